"""Training sequences of a fixed length, packed as a cutting-stock problem.

Documents are tokenized and cut into pieces no longer than a sequence. Piece lengths
are rounded up to a multiple of `step` tokens, which leaves a few hundred classes. A
linear program over patterns (sets of classes that fit one sequence) finds the fewest
sequences; its columns are generated one by one, each priced by a knapsack. Rounded
patterns are then handed to the pieces by their rank within their class. Only the
number of pieces per class reaches the driver.
"""

from __future__ import annotations

import os
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.llm.shared import written

CACHED_WORDS = 1 << 19
RANK_SALTS = 64


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, each encoded once.

    Most words are Latin letters, perhaps with marks behind them. The tokenizer
    lower-cases these and splits the marks off, so the letters go straight to its
    merge table; every other word takes the whole way.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # How the tokenizer writes each UTF-8 byte of a Latin letter.
        self.spelling = {k: k for k in range(0x80)} | {
            byte: spelled for first, second in ((0xC3, range(0x80, 0xC0)), (0xC4, range(0x80, 0xB0)))
            for code in second for byte, spelled in zip((first, code), map(ord, spell(bytes((first, code)).decode())[0][0]), strict=True)}

    def __missing__(self, raw: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        word = raw.decode()
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha() or max(letters) >= "\u0130":
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        elif letters == word:
            spelled = word.lower().encode().decode("latin-1").translate(self.spelling)
            ids = np.array([t.id for t in self.model.tokenize(spelled)], dtype="<u4").tobytes()
        else:
            ids = self[letters.encode()] + self[word[len(letters):].encode()]
        self[raw] = ids
        return ids


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, length: int, id: str = "doc_id", text: str = "text",
             with_ids: bool = False) -> DataFrame:
    """Pieces of at most `length` tokens of every text, its end token included.

    Returns id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), doc_tokens and, if asked for, the ids. A text is tokenized word by
    word: white space always separates tokens, so each distinct word is encoded once
    per task. Null texts are empty.
    """
    kind = docs.schema[id].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        known, end = WordIds(shared.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            row, start, size, crc, total, pieces = [], [], [], [], [], []
            # One text at a time becomes a Python object, since those of a whole batch take much memory.
            for i, value in enumerate(batch.column(1)):
                # bytes.split() cuts at ASCII white space only; the tokenizer sees any other.
                ids = memoryview(b"".join(map(known.__getitem__, (value.as_py() or "").encode().split())) + end)
                n = len(ids) // 4
                for at in range(0, n, length):
                    piece = ids[4 * at : 4 * (at + length)]
                    row.append(i)
                    start.append(at)
                    size.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(n)
                    if with_ids:
                        pieces.append(np.frombuffer(piece, dtype="<u4").astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), *[pa.array(x, pa.int64()) for x in (start, size, crc, total)]]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col(id).alias("id"), F.col(text)).mapInArrow(cut, schema)


def _best_pattern(value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern for item sizes 1, 2, ... with these values (unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(value))
        totals = best[room - n : room][::-1] + value[:n]
        k = int(totals.argmax())
        best[room], choice[room] = (totals[k], k + 1) if totals[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(len(value), dtype=np.int64), capacity
    while room:
        if choice[room]:
            pattern[choice[room] - 1] += 1
            room -= int(choice[room])
        else:
            room -= 1
    return float(best[capacity]), pattern


def cutting_stock(demand: np.ndarray, capacity: int, gap: float = 5e-4) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use each, so that every item is packed exactly once.

    demand[k] is the number of items of size k + 1. Columns are generated until the
    linear program is within `gap` of its lower bound, or 40 for each size; stopping there
    may leave more padding, but still packs every item. Items that rounding leaves over are
    packed largest first.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    b = demand[sizes - 1].astype(float)
    basis = [np.where(sizes == s, capacity // s, 0) for s in sizes]
    inverse = np.diag(1 / np.array([capacity // s for s in sizes], dtype=float))
    for _ in range(40 * len(sizes)):
        use, price = inverse @ b, inverse.sum(axis=0)
        value = np.full(capacity, -1.0)
        value[sizes - 1] = price
        worth, pattern = _best_pattern(value, capacity)
        if worth <= 1 + gap:  # the lower bound is the objective divided by this worth
            break
        column = pattern[sizes - 1]
        change = inverse @ column
        ratio = np.full(len(sizes), np.inf)
        np.divide(np.maximum(use, 0), change, out=ratio, where=change > 1e-9)
        leave = int(ratio.argmin())
        basis[leave] = column
        row = inverse[leave] / change[leave]
        inverse -= np.outer(change, row)
        inverse[leave] = row
    left, out = demand[sizes - 1].astype(np.int64).copy(), []
    for column, times in zip(basis, np.floor(inverse @ b + 1e-9).astype(np.int64), strict=True):
        column = column.astype(np.int64)
        times = min(int(times), *(int(x) for x in left[column > 0] // column[column > 0]))
        if times > 0:
            left -= times * column
            out.append((times, column))
    while left.any():
        column, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            column[k] = min(left[k], room // sizes[k])
            room -= int(column[k] * sizes[k])
        times = int((left[column > 0] // column[column > 0]).min())
        left -= times * column
        out.append((times, column))
    full = []
    for times, column in out:
        pattern = np.zeros(len(demand), dtype=np.int64)
        pattern[sizes - 1] = column
        full.append((times, pattern))
    return full


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, length: int = 4096, step: int = 16,
         id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens with little padding.

    `tokenizer` is the path of a tokenizers file; the default is word_bpe_49k.json in
    the folder that TOKENIZER_DIR names. Returns one row per piece: the columns of
    `tokenize`, `sequence_id` (from 0) and `offset` (the piece's first place in its
    sequence; pieces follow each other without gaps). No table is too small: an empty
    one gives no rows.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = F.ceil(F.col("length") / step).cast("int")
    pieces = written(tokenize(docs, tokenizer, end_id, length, id, text, with_ids)
                     .withColumn("size", size).withColumn("salt", F.pmod(F.xxhash64("id", "start"), F.lit(RANK_SALTS))))
    # One row per size and salt: a bounded number.
    groups = pieces.groupBy("size", "salt").agg(F.count("*").alias("n")).orderBy("size", "salt").toArrow()
    sizes, salts, n = (groups[c].to_numpy() for c in ("size", "salt", "n"))
    demand = np.bincount(sizes - 1, n, minlength=-(-length // step)).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(n)))[:-1]
    before -= np.concatenate(([0], np.cumsum(demand)))[sizes - 1]
    ranks = spark.createDataFrame(pa.table({"size": sizes, "salt": salts, "before": before}))
    rows, taken, sequence = [], np.zeros(len(demand), dtype=np.int64), 0
    for times, pattern in cutting_stock(demand, -(-length // step)):
        slot = 0
        for k in np.flatnonzero(pattern)[::-1]:
            each = int(pattern[k])
            rows.append((int(k) + 1, int(taken[k]), int(taken[k]) + each * times, each, sequence, slot))
            taken[k] += each * times
            slot += each
        sequence += times
    plan = spark.createDataFrame(rows, "size int, first bigint, last bigint, each bigint, sequence bigint, slot bigint")
    rank = F.row_number().over(Window.partitionBy("size", "salt").orderBy("id", "start", "ids_crc32")) - 1 + F.col("before")
    ranked = pieces.join(F.broadcast(ranks), ["size", "salt"]).withColumn("rank", rank)
    placed = (
        ranked.join(F.broadcast(plan), "size").where("rank >= first AND rank < last")
        .withColumn("sequence_id", F.expr("sequence + (rank - first) DIV each"))
        .withColumn("slot", F.expr("slot + (rank - first) % each"))
    )
    order = Window.partitionBy("sequence_id").orderBy("slot")
    offset = F.sum("length").over(order) - F.col("length")
    return placed.select(F.col("id").alias(id), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         offset.alias("offset"), *["ids"] * with_ids)
