"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every character that is no letter becomes a word
boundary. The model counts the 1-, 2- and 3-character sequences of each language,
boundaries included, in `BUCKETS` hash buckets. Scoring broadcasts the matrix of
log probabilities and sums the rows of a text's n-grams batch by batch.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.llm.shared import map_batches
from convorec.llm.textblocks import Block, blocks

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Learned languages with their log priors and log probabilities (language by bucket)."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


class _Letters:
    """Lower-case code point of every letter and 0 for all other characters, found as they occur."""

    def __init__(self) -> None:
        self.known = None

    def __reduce__(self):
        return _Letters, ()  # each task finds its own

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        if self.known is None:
            self.known = np.full(0x110000, -1, dtype=np.int32)
        out = self.known[codes]
        if (out < 0).any():
            for i in np.unique(codes[out < 0]):
                low = chr(i).lower()
                self.known[i] = (ord(low) if len(low) == 1 else i) if chr(i).isalpha() else 0
            out = self.known[codes]
        return out


_LETTERS = _Letters()


def ngrams(block: Block) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket at every position for each size, where texts begin there, and their numbers of letters.

    A position where no n-gram of letters starts has the extra bucket `BUCKETS`.
    """
    codes = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))[block.offsets]
    texts = np.arange(len(block))
    # A boundary before each text and two after the last keep n-grams inside a text.
    symbols = np.zeros(len(codes) + len(block) + 2, dtype=np.uint32)
    symbols[np.arange(len(codes)) + np.repeat(texts, np.diff(begins)) + 1] = _LETTERS(codes)
    letter = symbols > 0
    starts = begins[:-1] + texts
    letters = np.add.reduceat(letter[:-2], starts, dtype=np.int64)
    last = len(symbols) - 2
    hashed, found = np.zeros(last, dtype=np.uint32), []
    for n in SIZES:
        hashed = (hashed + symbols[n - 1 : last + n - 1]) * np.uint32(0x9E3779B1)
        # The ends of an n-gram may be boundaries; single characters and the middle are letters.
        valid = letter[:last] if n == 1 else letter[1 : last + 1] if n == 3 else letter[:last] | letter[1 : last + 1]
        found.append(np.where(valid, (hashed ^ (hashed >> np.uint32(15))) & np.uint32(BUCKETS - 1), np.uint32(BUCKETS)))
    return found, starts, letters


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the n-grams of every document whose language is not null.

    The driver receives one row per language and non-empty bucket.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        documents: Counter = Counter()
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for block in blocks(batch.column(0)):
                found, starts, _ = ngrams(block)
                own = names[block.first : block.first + len(block)]
                documents.update(own)
                present, code = np.unique(own, return_inverse=True)
                shift = np.repeat(code * (BUCKETS + 1), np.diff(np.append(starts, len(found[0]))))
                sums = sum(np.bincount(g + shift, minlength=len(present) * (BUCKETS + 1)) for g in found)
                for name, part in zip(present, sums.reshape(len(present), -1), strict=True):
                    totals[name] = totals.get(name, 0) + part[:BUCKETS]
        for name, sums in totals.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(used) + 1), pa.string()), pa.array(np.append(used, -1)),
                 pa.array(np.append(sums[used], documents[name]))], ["lang", "bucket", "n"])

    known = docs.select(F.col(text), F.col(language).cast("string").alias("lang")).where("lang IS NOT NULL")
    rows = (known.mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(rows["lang"].to_pylist(), dtype=object)
    buckets, n = rows["bucket"].to_numpy(), rows["n"].to_numpy().astype(float)
    languages = sorted(set(names))
    counts, sizes = np.zeros((BUCKETS, len(languages))), np.zeros(len(languages))
    for k, name in enumerate(languages):
        mine = names == name
        counts[buckets[mine & (buckets >= 0)], k] = n[mine & (buckets >= 0)]
        sizes[k] = n[mine & (buckets < 0)].sum()
    counts += 0.5
    weights = np.zeros((len(languages), BUCKETS + 1))
    weights[:, :BUCKETS] = np.log(counts / counts.sum(axis=0)).T
    return LanguageModel(languages, np.log(sizes / max(sizes.sum(), 1)), weights)


def identify(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every text: (id, lang_pred, score).

    `score` is the posterior probability of `lang_pred`. A text that is null or has
    no letter is undetermined (`und`) with score 0; so is every text when the model
    knows no language. Ties go to the first language in alphabetical order. One row
    is returned per input row, repeated or null ids included.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.priors, model.weights))
    kind = docs.schema[id].dataType.simpleString()

    def predict(batch: pa.RecordBatch):
        own = LanguageModel(*shared.value)
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        for block in blocks(batch.column(1)):
            found, starts, letters = ngrams(block)
            best, score = np.full(len(block), len(own.languages)), np.zeros(len(block))
            if own.languages:
                sums = np.stack([prior + np.add.reduceat(sum(column[g] for g in found), starts)
                                 for prior, column in zip(own.priors, own.weights, strict=True)], axis=1)
                sums -= sums.max(axis=1, keepdims=True)
                known = letters > 0
                best[known] = sums.argmax(axis=1)[known]
                score[known] = (1 / np.exp(sums).sum(axis=1))[known]
            yield {"id": batch.column(0).slice(block.first, len(block)), "lang_pred": names[best], "score": score}

    out = map_batches(docs.select(F.col(id), F.col(text)), predict, f"id {kind}, lang_pred string, score double")
    return out.withColumnRenamed("id", id)
