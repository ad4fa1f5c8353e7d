"""Repeated strings: bytes that an earlier document already holds.

A byte is repeated when it lies in a string of `length` bytes that also occurs in a
document with a smaller id. Finding these strings by sorting every suffix would shuffle
many times the input. Here a document is cut into phrases instead, at places that the
text itself chooses: each string is represented by the smallest hash among its short
substrings, its anchor, and neighbouring strings with one anchor form a phrase. Equal
strings have equal anchors wherever they occur, so

1. of documents with equal texts only the smallest is looked at, the others are repeated as a whole;
2. anchors that only one document has are dropped, which removes all unique text;
3. a phrase that a smaller document also has is repeated as a whole;
4. where phrases with one anchor differ, at the edges of repeated passages, their
   strings are compared one by one.

The result is exact and no step compares pairs of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.llm.shared import free_shuffles, hash_bitmap, in_bitmap, map_batches, release, written
from convorec.llm.textblocks import Block, RollingHash, blocks, mix

# Short anchors make fewer phrases; long ones are less often shared by chance.
ANCHOR = 24
COUNTED = 1 << 20
# Filters get a bit for so many bytes of text, within these powers of two.
BYTES_PER_BIT = 8
LEAST_LOG_BITS, MOST_LOG_BITS = 20, 30
# Texts handled at once, which bounds the memory for copies of them.
ROWS = 1024


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


class Phrases:
    """Phrases of a block: text i, the first and last start of their strings, and their anchors."""

    def __init__(self, block: Block, length: int):
        n = len(block.data)
        self.rolling = RollingHash(block.data)
        self.length = length
        if n < length:
            self.text = self.first = self.last = self.middle = np.zeros(0, dtype=np.int64)
            self.anchor = np.zeros(0, dtype=np.uint64)
            return
        place = np.arange(n - ANCHOR + 1)
        hashes = self.rolling.ranges(place, place + ANCHOR)
        # Hash above, place below: the minimum is the leftmost of equal hashes.
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
        at = (_smallest(ranked, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        sizes = np.diff(block.offsets)
        text = np.repeat(np.arange(len(block)), sizes)[: len(at)]
        inside = np.flatnonzero(np.arange(len(at)) + length <= block.offsets[text + 1])
        at, text = at[inside], text[inside]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        self.text = text[begin]
        self.first = inside[begin]
        self.last = inside[np.append(begin[1:], len(at)) - 1] if len(at) else begin
        self.anchor = hashes[at[begin]]
        # Strings up to here hold the bytes before the anchor, those from here on the bytes behind it.
        self.middle = at[begin] - (length - ANCHOR) // 2

    def names(self) -> np.ndarray:
        """Equal for equal phrases."""
        return mix(self.rolling.ranges(self.first, self.last + self.length) + (self.last - self.first).astype(np.uint64))

    def sides(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal for phrases that may share strings left or right of the middle, as 32-bit hashes."""
        anchor = self.middle + (self.length - ANCHOR) // 2
        out = []
        for used, start, end in ((self.first <= self.middle, self.middle, anchor + ANCHOR),
                                 (self.last >= self.middle, anchor, self.middle + self.length)):
            value = names.copy()
            value[used] = self.rolling.ranges(start[used], end[used])
            out.append((value >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return out[0], out[1]


def _originals(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Names of the rows whose text no smaller id has, and the power of two for filters of their strings."""
    texts = docs.where(F.octet_length("text") >= length).groupBy(F.md5(F.col("text").cast("binary")).alias("digest")).agg(
        F.min(F.struct("id", "name")).alias("least"), F.first(F.octet_length("text")).alias("size"))
    texts = written(texts.select("least.name", "size"))
    size = texts.agg(F.sum("size")).first()[0] or 0
    log_bits = min(max((size // BYTES_PER_BIT).bit_length(), LEAST_LOG_BITS), MOST_LOG_BITS)
    originals = hash_bitmap(texts, "name", log_bits - 2)
    release(texts)
    return originals, log_bits


def _is_original(batch: pa.RecordBatch, originals: np.ndarray) -> np.ndarray:
    return in_bitmap(originals, batch.column("name").to_numpy().view(np.uint64))


def _slices(batch: pa.RecordBatch):
    return (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS))


def _original_blocks(batch: pa.RecordBatch, originals: np.ndarray):
    """Blocks of the texts to look at, each with the rows that its text numbers count."""
    for part in _slices(batch):
        part = part.filter(pa.array(_is_original(part, originals)))
        for block in blocks(part.column("text")):
            yield part, block


def _shared_anchors(docs: DataFrame, originals, length: int) -> DataFrame:
    """Anchors that more than one text has, as 32-bit hashes: enough for the bitmap made of them."""

    def count(batches):
        held, size = [], 0

        def counted():
            value, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(value.view(np.int32)), pa.array(n)], ["anchor", "n"])

        for batch in batches:
            for _, block in _original_blocks(batch, originals.value):
                found = Phrases(block, length)
                bounds = np.searchsorted(found.text, np.arange(len(block) + 1))
                anchor = found.anchor.astype(np.uint32)
                own = [np.unique(anchor[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a]
                held += own
                size += sum(map(len, own))
                if size >= COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select("name", "text").mapInArrow(count, "anchor int, n bigint").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")


def _phrases(docs: DataFrame, kind: str, originals, anchors: np.ndarray, length: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(anchors)

    def list_phrases(batch: pa.RecordBatch):
        for rows, block in _original_blocks(batch, originals.value):
            found = Phrases(block, length)
            known = np.flatnonzero(in_bitmap(shared.value, found.anchor))
            row = pa.array(block.first + found.text[known])
            begin = block.offsets[found.text[known]]
            names = found.names()
            left, right = found.sides(names)
            yield {"id": rows.column(0).take(row), "key": rows.column(1).take(row), "left": left[known],
                   "right": right[known], "phrase": names[known], "start": found.first[known] - begin,
                   "end": found.last[known] + length - begin}

    return map_batches(docs, list_phrases, f"id {kind}, key int, left int, right int, phrase bigint, start int, end int")


def _strings(docs: DataFrame, kind: str, originals, first: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> DataFrame:
    """Strings left and right of the middle of the phrases in `first` whose bytes on that side are in `left` or `right`."""
    shared = docs.sparkSession.sparkContext.broadcast((first, left, right))

    def list_strings(batch: pa.RecordBatch):
        for rows, block in _original_blocks(batch, originals.value):
            keys = rows.column(1).to_numpy().astype(np.int64).view(np.uint64)
            found = Phrases(block, length)
            names = found.names()
            wanted = in_bitmap(shared.value[0], names ^ keys[block.first + found.text])
            left, right = (wanted & in_bitmap(bits, side.astype(np.int64).view(np.uint64))
                           for bits, side in zip(shared.value[1:], found.sides(names), strict=True))
            first = np.where(left, found.first, np.maximum(found.first, found.middle))
            last = np.where(right, found.last, np.minimum(found.last, found.middle))
            size = np.where(left | right, np.maximum(last - first + 1, 0), 0)
            place = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            text = np.repeat(found.text, size)
            row = pa.array(block.first + text)
            yield {"id": rows.column(0).take(row), "key": rows.column(1).take(row),
                   "string": found.rolling.ranges(place, place + length), "start": place - block.offsets[text]}

    return map_batches(docs, list_strings, f"id {kind}, key int, string bigint, start int")


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Texts without the bytes that documents with smaller ids already hold.

    Texts are taken as UTF-8 bytes. Every string of `length` bytes that also starts in
    a document with a smaller id is removed; overlaps count, and strings are judged on
    the input, not on what is left. Returns one row per input row: the id, `n_bytes`,
    `removed` (array of start and end of the maximal removed runs) and `kept` (the
    remaining bytes). Null texts are empty. Rows with a null id stay whole and remove
    nothing; rows with equal ids do not remove each other's text.
    """
    kind = docs.schema[id].dataType.simpleString()
    docs = docs.select(F.col(id).alias("id"), F.hash(id, text).alias("key"), F.col(text).alias("text"), F.xxhash64(id, text).alias("name"))
    known = docs.where("id IS NOT NULL")
    firsts, log_bits = _originals(known, length)
    originals = docs.sparkSession.sparkContext.broadcast(firsts)
    # Shorter texts hold no string of this length.
    known = known.where(F.octet_length("text") >= length)
    anchors = hash_bitmap(_shared_anchors(known, originals, length), "anchor", log_bits)
    first = lambda value, by: F.min(value).over(Window.partitionBy(by))
    phrases = _phrases(known, kind, originals, anchors, length).withColumn("first", first(F.struct("id", "key"), "phrase"))
    # A repeated phrase is a span; the names are only needed of the first of its kind.
    repeated = F.col("first.id") < F.col("id")
    phrases = written(phrases.select("id", "key", "start", "end", repeated.alias("repeated"), *[F.when(~repeated, F.col(c)).alias(c) for c in ("left", "right", "phrase")]))

    # Phrases that differ may still share strings if the bytes on one side of their anchors agree.
    single = phrases.where("NOT repeated")
    names = hash_bitmap(single.select(F.col("phrase").bitwiseXOR(F.col("key").cast("bigint")).alias("name")), "name", log_bits - 2)
    several = lambda side: hash_bitmap(
        single.groupBy(side).agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most"), side, log_bits - 3)
    left, right = several("left"), several("right")
    by_text = lambda spans: spans.groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    whole = written(by_text(phrases.where("repeated")))
    release(phrases)
    strings = _strings(known, kind, originals, names, left, right, length)
    strings = strings.withColumn("first", first("id", "string")).where("first < id")
    parts = written(by_text(strings.select("id", "key", "start", (F.col("start") + length).alias("end"))))
    spans = whole.unionByName(parts).groupBy("id", "key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    free_shuffles(docs.sparkSession)

    def cut(batch: pa.RecordBatch):
        for part in _slices(batch):
            yield cut_rows(part)

    def cut_rows(batch: pa.RecordBatch) -> dict:
        removed, kept, sizes = [], [], []
        copied = batch.column("id").is_valid().to_numpy(zero_copy_only=False) & ~_is_original(batch, originals.value)
        for value, found, copy in zip(batch.column("text").to_pylist(), batch.column("spans"), copied, strict=True):
            data = (value or "").encode()
            runs = []
            if copy and len(data) >= length:
                runs = [{"start": 0, "end": len(data)}]
            elif found.is_valid:
                start, end = (found.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > end[:-1])
                runs = [{"start": int(a), "end": int(b)} for a, b in
                        zip(start[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1], strict=True)]
            places = [0, *(x for run in runs for x in (run["start"], run["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(places[::2], places[1::2], strict=True)))
            removed.append(runs)
            sizes.append(len(data))
        return {"id": batch.column(0), "n_bytes": sizes, "removed": removed, "kept": kept}

    out = map_batches(docs.join(spans, ["id", "key"], "left").select("id", "text", "name", "spans"), cut,
                      f"id {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
    return out.withColumnRenamed("id", id)
