"""Near copies: documents whose word shingles overlap almost wholly, joined exactly.

A size-aware heavy-light join. Documents with equal shingle sets form one class and
take part once.

* Small sets enumerate their fixed-size subsets. Two sets that share a subset of
  enough shingles are linked, so one comparison with the smallest set of each subset
  connects all of them.
* Large sets scan inverted lists. Two similar sets share one of their rarest shingles,
  so only these are listed. Candidates pass two bounds that need no set (shingles that
  nobody else lists, and the parity of hash counts) and one on histograms of their hashes;
  the rest are compared shingle by shingle.

The size at which subsets give way to lists is the one with the lowest total cost.
Components are all that is returned, so each list first compares its members with one
of them; further pairs are only made between members that are still apart.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.llm.shared import components, hash_bitmap, in_bitmap, map_batches, release, written
from convorec.llm.textblocks import blocks, mix, shingles, words

# A shingle is common if this many texts among about COUNTED neighbouring shingles have it.
COMMON = 3
COUNTED = 1 << 22
# Subsets are considered for sets below this size only: their number grows steeply.
SMALLEST_LISTED = 30
PARITY = ["parity0", "parity1", "parity2", "parity3"]


def _sets(column: pa.Array, shingle_words: int):
    """(first row, sorted distinct shingle hashes of each text) of every block of texts."""
    for block in blocks(column):
        hashes, bounds = shingles(words(block), shingle_words)
        yield block.first, [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(block))]


def _frequent(parts: list[np.ndarray], least: int) -> np.ndarray:
    """Values that occur `least` times in all parts together, in order. Empties the list, to hold the values once."""
    values = np.concatenate(parts)
    parts.clear()
    values.sort()
    return np.unique(values[least - 1 :][values[least - 1 :] == values[: max(0, len(values) - least + 1)]])


def _common_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def count(batches):
        held, size = [], 0

        def common():
            return pa.RecordBatch.from_arrays([pa.array(_frequent(held, COMMON).view(np.int64))], ["shingle"])

        for batch in batches:
            for _, sets in _sets(batch.column(0), shingle_words):
                held.append(np.concatenate(sets))
                size += len(held[-1])
                if size >= COUNTED:
                    yield common()
                    size = 0
        if held:
            yield common()

    return texts.mapInArrow(count, "shingle bigint")


def _least_overlap(n, percent: int):
    """The fewest shingles that a set of n shares with any set it is linked to."""
    return -(-percent * n // 100)


def _described(docs: DataFrame, kind: str, common: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """Per document: size, checksum and hash parities of its set, and its rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batch: pa.RecordBatch):
        # Given out block by block, since the lists of a whole batch would take much memory.
        for first, sets in _sets(batch.column(1), shingle_words):
            n, total, listed, parity = [], [], [], []
            for own in sets:
                often = in_bitmap(shared.value, own)
                ranked = np.concatenate((own[~often], own[often]))
                n.append(len(own))
                total.append(mix(own).sum(dtype=np.uint64) if len(own) else np.uint64(0))
                listed.append(ranked[: len(own) if len(own) < SMALLEST_LISTED else len(own) - _least_overlap(len(own), percent) + 1].view(np.int64))
                counts = np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=256) & 1
                parity.append(np.packbits(counts.astype(np.uint8)).view(np.int64))
            parities = np.stack(parity)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum([len(x) for x in listed]))).astype(np.int32)),
                                             pa.array(np.concatenate(listed)))
            yield {"id": batch.column(0).slice(first, len(sets)), "n": n, "total": np.array(total, dtype=np.uint64), "listed": lists,
                   **{name: parities[:, k].copy() for k, name in enumerate(PARITY)}}

    return map_batches(docs, describe, f"id {kind}, n bigint, total bigint, listed array<bigint>, "
                       + ", ".join(f"{name} bigint" for name in PARITY))


def _subset_links(small: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links between small sets that share a subset of enough shingles."""

    def enumerate_subsets(batch: pa.RecordBatch):
        out = {"id": [], "n": [], "shared": [], "subset": []}
        for name, n, listed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            own = mix(listed.values.to_numpy().view(np.uint64))
            total = own.sum(dtype=np.uint64)
            for left_out in range(n - _least_overlap(n, percent) + 1):
                for some in combinations(range(n), left_out):
                    out["id"].append(name)
                    out["n"].append(n)
                    out["shared"].append(n - left_out)
                    out["subset"].append(int((total - own[list(some)].sum(dtype=np.uint64)).view(np.int64)))
        yield out

    subsets = map_batches(small.select("id", "n", "listed"), enumerate_subsets,
                          f"id {kind}, n bigint, shared bigint, subset bigint")
    least = subsets.groupBy("shared", "subset").agg(F.min(F.struct("n", "id")).alias("least"), F.count("*").alias("sets")).where("sets > 1")
    return (subsets.join(least, ["shared", "subset"])
            .where((F.col("id") != F.col("least.id"))
                   & (100 * F.col("shared") >= percent * (F.col("n") + F.col("least.n") - F.col("shared"))))
            .select(F.col("id").alias("a"), F.col("least.id").alias("b")).distinct())


def _may_link(a: str, b: str, percent: int):
    """Whether two listed sets can be similar, by bounds alone."""
    c = lambda side, name: F.col(f"{side}.{name}")
    total = c(a, "n") + c(b, "n")
    # With i shared shingles of u in both: i >= p u / 100 means i >= p total / (100 + p).
    most = F.least(c(a, "n") - c(a, "alone"), c(b, "n") - c(b, "alone"))
    apart = sum((F.bit_count(c(a, name).bitwiseXOR(c(b, name))) for name in PARITY), F.lit(0))
    return (((100 + percent) * most >= percent * total)
            & ((100 + percent) * apart <= (100 - percent) * total))


def _read_sets(docs: DataFrame, pairs: DataFrame, describe, schema: str, shingle_words: int) -> DataFrame:
    """Written rows of `describe(set)` for the documents that occur in pairs (a, b)."""
    wanted = hash_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id").alias("key")), "key", 24)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batch: pa.RecordBatch):
        batch = batch.filter(pa.array(in_bitmap(shared.value, batch.column(2).to_numpy().view(np.uint64))))
        for first, sets in _sets(batch.column(1), shingle_words):
            yield {"id": batch.column(0).slice(first, len(sets)), "own": pa.array([describe(own) for own in sets], pa.list_(pa.int64()))}

    # The bitmap lets a few others through, which the joins leave out.
    return written(map_batches(docs.withColumn("key", F.xxhash64("id")), read, schema))


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("own").alias("own_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("own").alias("own_b")), "b"))


def _verified(docs: DataFrame, kind: str, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Histograms of the hashes come first: two sets differ in at least as many shingles as
    their histograms differ in counts. Only pairs that pass have their whole sets compared.
    """
    pairs, schema = written(pairs), f"id {kind}, own array<bigint>"
    counts = _read_sets(docs, pairs, lambda own: np.bincount((own >> np.uint64(55)).astype(np.int64), minlength=512), schema, shingle_words)
    sum_up = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)
    apart = sum_up(F.zip_with("own_a", "own_b", lambda x, y: F.abs(x - y)))
    close = written(_both(pairs, counts).where(
        (100 + percent) * apart <= (100 - percent) * (sum_up(F.col("own_a")) + sum_up(F.col("own_b")))).select("a", "b"))
    release(pairs, counts)

    sets = _read_sets(docs, close, lambda own: own.view(np.int64), schema, shingle_words)
    common = F.size(F.array_intersect("own_a", "own_b"))
    similar = written(_both(close, sets).where(100 * common >= percent * (F.size("own_a") + F.size("own_b") - common)).select("a", "b"))
    release(close, sets)
    return similar


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents connected by near-equal shingle sets.

    Words are separated by ASCII white space, ASCII letters are lower-cased. The set of
    a text holds its distinct `shingle_words`-word shingles; with fewer words, the
    whole sequence is the one shingle. Two texts are linked when 100 times the shared
    shingles are at least `percent` times all shingles of both.

    Returns (id, n_shingles, component_id) for every input row; `component_id` is the
    smallest id reachable over links, the own one included. Texts without words (null
    texts too) and rows with a null id are linked with nothing. Ids should be unique: of
    several texts under one id, the links of all are joined.
    """
    kind = docs.schema[id].dataType.simpleString()
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    common = hash_bitmap(_common_shingles(docs.select("text"), shingle_words), "shingle")
    described = written(_described(docs, kind, common, shingle_words, percent))
    classes = written(
        described.where("n > 0 AND id IS NOT NULL").groupBy("n", "total")
        .agg(F.min("id").alias("id"), F.first("listed").alias("listed"), *[F.first(p).alias(p) for p in PARITY]))
    # Sets of fewer shingles than this are linked to equal ones only.
    several = classes.where(F.col("n") >= -(-percent // (100 - percent)))

    prefix = (F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1).cast("int")
    lists = several.select("id", "n", prefix.alias("length"), F.posexplode(F.slice("listed", 1, prefix)).alias("place", "shingle"))
    lists = written(lists.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1"))

    # Cost of both ways for each small size: entries scanned, and subsets made.
    scanned = {r["n"]: r["cost"] for r in lists.where(F.col("n") < SMALLEST_LISTED).groupBy("n").agg(F.sum("sets").alias("cost")).collect()}
    amount = {r["n"]: r["count"] for r in several.where(F.col("n") < SMALLEST_LISTED).groupBy("n").count().collect()}
    made = {n: count * sum(comb(n, k) for k in range(n - _least_overlap(n, percent) + 1)) for n, count in amount.items()}
    cost = lambda size: sum(c for n, c in made.items() if n < size) + sum(c for n, c in scanned.items() if n >= size)
    boundary = min(range(SMALLEST_LISTED + 1), key=cost)
    links = written(_subset_links(several.where(F.col("n") < boundary), kind, percent))
    # From here on the listed shingles are not needed, which are most of both tables.
    heavy = described, classes
    described, classes = written(described.select("id", "n", "total")), written(classes.drop("listed"))
    release(*heavy)

    own = Window.partitionBy("id")
    entries = written(
        lists.where(F.col("n") >= _least_overlap(boundary, percent))
        # Rarer shingles of the set that nobody else lists: a set with this shingle lacks them.
        .withColumn("alone", F.col("place") + 1 - F.row_number().over(own.orderBy("place")))
        .withColumn("before", F.lag("shingle").over(own.orderBy("place")))
        .join(classes.select("id", *PARITY), "id").drop("length", "place", "sets"))
    fields = ["id", "n", "alone", *PARITY]
    first = F.min(F.struct("alone", "id", "n", *PARITY)).over(Window.partitionBy("shingle"))
    stars = entries.select(F.struct(*fields).alias("x"), first.alias("y")).where(F.col("x.id") != F.col("y.id"))
    stars = stars.where(_may_link("x", "y", percent)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    links = written(links.unionByName(_verified(docs, kind, stars, shingle_words, percent)))

    # Only members of a list that are still apart need to be compared with each other.
    group = components(links)
    apart = entries.join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = written(apart.withColumn("least", F.min("component").over(Window.partitionBy("shingle")))
                    .withColumn("most", F.max("component").over(Window.partitionBy("shingle"))).where("least < most").drop("least", "most"))
    x, y = apart.alias("x"), apart.alias("y")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.component") != F.col("y.component"))
                   # Sets that also share the entry before this one have met there.
                   & ~F.coalesce(F.col("x.before") == F.col("y.before"), F.lit(False)) & _may_link("x", "y", percent))
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    group = components(links.unionByName(_verified(docs, kind, pairs, shingle_words, percent)))

    named = described.select("id", "n", "total").join(classes.select("n", "total", F.col("id").alias("first")), ["n", "total"], "left")
    linked = named.join(group.withColumnRenamed("id", "first"), "first", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return linked.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"))
