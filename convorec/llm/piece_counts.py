"""Word-piece counts of texts by a longest-match automaton.

Word-piece tokenizers cut a word greedily into the longest pieces of a vocabulary.
The automaton here is the vocabulary's trie with failure links: where no edge
continues, the link leads to the node for what remains after the longest pieces have
been taken off, and a stored count says how many pieces those were. Reading a word
costs time linear in its length, and no piece is ever built.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 1 << 19


def load_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """First and following pieces of a sentencepiece model file.

    Pieces that begin a word carry the mark U+2581 there.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return ([p[1:] for p in pieces if p[0] == "▁" and len(p) > 1], [p for p in pieces if "▁" not in p])


class PieceCounter:
    """Counts the greedy pieces of words; a word that cannot be cut counts as one unknown piece."""

    def __init__(self, first: list[str], following: list[str]):
        # Node 0 starts a word, node 1 starts each following piece.
        self.edges: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((0, first), (1, following)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.edges[node]:
                        self.edges[node][c] = len(self.edges)
                        self.edges.append({})
                        ends.append(False)
                    node = self.edges[node][c]
                ends[node] = bool(piece)
        self.links, self.popped = [-1] * len(self.edges), [0] * len(self.edges)
        level = [0, 1]
        while level:
            below = []
            for node in level:
                for c, child in self.edges[node].items():
                    below.append(child)
                    if ends[child]:
                        self.links[child], self.popped[child] = 1, 1
                        continue
                    at, count = self.links[node], self.popped[node]
                    while at >= 0 and c not in self.edges[at]:
                        count += self.popped[at]
                        at = self.links[at]
                    if at >= 0:
                        self.links[child], self.popped[child] = self.edges[at][c], count
            level = below

    def count(self, word: str) -> int:
        """Number of pieces; 0 for a word that the vocabulary cannot spell."""
        node = count = 0
        for c in word:
            while c not in self.edges[node]:
                count += self.popped[node]
                node = self.links[node]
                if node < 0:
                    return 0
            node = self.edges[node][c]
        while node > 1:
            count += self.popped[node]
            node = self.links[node]
        return count if node == 1 else 0


def count_pieces(docs: DataFrame, vocabulary: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words, word pieces and unknown words of every text: (id, n_words, n_pieces, n_unknown).

    `vocabulary` is the path of a sentencepiece model; the default is
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Words are separated
    by white space. An unknown word counts as one piece. Null texts count as empty;
    one row is returned per input row.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))
    kind = docs.schema[id].dataType.simpleString()

    class Known(dict):
        counter = None

        def __missing__(self, word: str) -> int:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n = self.counter.count(word)
            return n

    def count(batches):
        known = Known()
        known.counter = PieceCounter(*shared.value)
        for batch in batches:
            words, pieces, unknown = [], [], []
            for value in batch.column(1).to_pylist():
                counts = list(map(known.__getitem__, (value or "").split()))
                missing = counts.count(0)
                words.append(len(counts))
                pieces.append(sum(counts) + missing)
                unknown.append(missing)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, pa.int64()) for x in (words, pieces, unknown)]],
                                             ["id", "n_words", "n_pieces", "n_unknown"])

    out = docs.select(F.col(id).alias("id"), F.col(text)).mapInArrow(count, f"id {kind}, n_words bigint, n_pieces bigint, n_unknown bigint")
    return out.withColumnRenamed("id", id)
