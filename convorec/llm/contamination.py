"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of `window` neighbouring words. A window can
only occur in a document that holds all of its shingles, so the join needs a single
one of them: the rarest, counted over all documents. Windows with a shingle that no
document holds are dropped at once. Where a document holds the rarest shingle, the
shingle's place in the window fixes where the window would start; the words around it
travel with the candidate and are compared with the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.llm.shared import hash_bitmap, in_bitmap, map_batches, written
from convorec.llm.textblocks import ALPHANUMERIC, blocks, windows, words

SHINGLE_WORDS = 3


def _item_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(item, window words as bytes, their number, shingles) of every item."""

    def cut(batch: pa.RecordBatch):
        names = batch.column(0).to_pylist()
        out = {"item": [], "words": [], "size": [], "shingles": []}
        for block in blocks(batch.column(1)):
            found = words(block, ALPHANUMERIC)
            for i in range(len(block)):
                own = found.hashes[found.bounds[i] : found.bounds[i + 1]]
                size = min(window, len(own))
                for k in range(len(own) - size + 1 if size else 0):
                    part = own[k : k + size]
                    out["item"].append(names[block.first + i])
                    out["words"].append(part.tobytes())
                    out["size"].append(size)
                    out["shingles"].append(windows(part, min(SHINGLE_WORDS, size)).view(np.int64))
        yield out

    return map_batches(benchmark.select(F.col(item).cast("string"), F.col(text)), cut,
                       "item string, words binary, size int, shingles array<bigint>")


def _occurrences(docs: DataFrame, known: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle of the benchmark occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batch: pa.RecordBatch):
        found = []
        for block in blocks(batch.column(0)):
            own = words(block, ALPHANUMERIC)
            for size in sizes:
                hashes = windows(own.hashes, size)
                found.append(hashes[in_bitmap(shared.value, hashes)])
        if found:
            value, n = np.unique(np.concatenate(found), return_counts=True)
            yield {"shingle": value, "n": n}

    return map_batches(docs, count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, kind: str, anchors: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """(id, n_words, found) per document; `found` lists anchors with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(anchors)
    near = window - 1

    def find(batch: pa.RecordBatch):
        for block in blocks(batch.column(1)):
            own = words(block, ALPHANUMERIC)
            hits = [(place, np.full(len(place), size)) for size in sizes
                    for place in [np.flatnonzero(in_bitmap(shared.value, windows(own.hashes, size)))]]
            place = np.concatenate([p for p, _ in hits] or [np.zeros(0, np.int64)])
            size = np.concatenate([s for _, s in hits] or [np.zeros(0, np.int64)])
            text = np.searchsorted(own.bounds, place, side="right") - 1
            inside = place + size <= own.bounds[text + 1]
            order = np.flatnonzero(inside)[np.argsort(text[inside], kind="stable")]
            place, size, text = place[order], size[order], text[order]
            value = np.zeros(len(place), dtype=np.uint64)
            for s in sizes:
                value[size == s] = windows(own.hashes, s)[place[size == s]]
            # Words outside the text are 0, which no word hashes to in practice.
            around = place[:, None] + np.arange(-near, near + 1)
            valid = (around >= own.bounds[text][:, None]) & (around < own.bounds[text + 1][:, None])
            context = np.where(valid, own.hashes[np.clip(around, 0, max(len(own.hashes) - 1, 0))], np.uint64(0)) if len(place) else np.zeros((0, 2 * near + 1), np.uint64)
            cuts = np.searchsorted(text, np.arange(len(block) + 1))
            structs = pa.StructArray.from_arrays(
                [pa.array(value.view(np.int64)), pa.array(place - own.bounds[text]),
                 pa.array([c.tobytes() for c in context], pa.binary())], ["shingle", "place", "context"])
            yield {"id": batch.column(0).slice(block.first, len(block)), "n_words": np.diff(own.bounds),
                   "found": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), structs)}

    return map_batches(docs, find, f"id {kind}, n_words bigint, found array<struct<shingle:bigint,place:bigint,context:binary>>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = 13,
                       least_share: float = 0.05) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words these cover.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII
    letters lower-cased. Every `window` neighbouring words of an item are a window; a
    shorter item that has words is one window. Returns one row per input row: the
    id, `n_words`, `n_hit` (words inside any occurrence of a window), `items` (sorted
    distinct ids, as strings, of items with occurring windows) and `contaminated`
    (some word is hit and at least `least_share` of all words are). Null texts have
    no words. An item with a null id marks words but is not listed.
    """
    kind = docs.schema[id].dataType.simpleString()
    cut = written(_item_windows(benchmark, item, item_text, window).withColumn("window", F.monotonically_increasing_id()))
    sizes = [r[0] for r in cut.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect()]
    texts = docs.select(F.col(text))
    each = cut.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    counts = written(_occurrences(texts, hash_bitmap(each, "shingle"), sizes))
    # A shingle that occurs nowhere has no count; its windows get a null minimum and go.
    rarest = (
        each.join(counts, "shingle", "left").groupBy("window")
        .agg(F.min(F.coalesce("n", F.lit(0))).alias("least"), F.min(F.struct("n", "shingle", "offset")).alias("anchor"))
        .where("least > 0").select("window", "anchor.shingle", "anchor.offset")
    )
    wanted = written(cut.drop("shingles").join(rarest, "window"))
    found = written(_candidates(docs.select(F.col(id), F.col(text)), kind, hash_bitmap(wanted, "shingle"), sizes, window)
                    .withColumn("row", F.monotonically_increasing_id()))
    places = found.where(F.size("found") > 0).select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*")
    start = F.col("place") - F.col("offset")
    hits = written(
        places.join(wanted, "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words"))
               & (F.expr(f"substring(context, ({window - 1} - offset) * 8 + 1, size * 8)") == F.col("words")))
        .select("row", "item", start.alias("start"), (start + F.col("size")).alias("end")).distinct()
    )
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = (
        hits.select("row", "start", "end").distinct()
        .select("row", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))).alias("n"))
        .groupBy("row").agg(F.sum("n").alias("n_hit"))
    )
    items = hits.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return found.select("row", "id", "n_words").join(covered.join(items, "row"), "row", "left").select(
        F.col("id").alias(id), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(str(least_share)).cast("decimal(9,6)"))).alias("contaminated"))
