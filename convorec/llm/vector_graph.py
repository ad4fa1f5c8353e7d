"""Near copies among embeddings, found on a pruned proximity graph.

Equal vectors form one class and take part once. Centres divide the space into
cluster shards; every vector joins its `overlap` nearest ones, so neighbours on two
sides of a border meet. Each shard links its vectors to a few neighbours, pruned so
that no link is kept whose target a kept neighbour is already closer to. The adjacency
lists of all shards are united. Greedy searches then start from the medoid of a shard
and, once near the query, expand every vector within range.

A group of near vectors can span many more shards than one vector joins. So the search
goes on from shard to shard: each vector is at home in its nearest shard, and the links
found so far lead from it to the homes of others. Two homes joined by a lead are compared
in full, in double precision; vectors found in range there lead on, until no new pair of
homes turns up. Links are counted per vector within each comparison, so their number may
grow with the square of a group while the rows written do not.

`audit_recall` compares the links of a share of the vectors with those of an exhaustive
search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.llm.shared import components, map_batches, written

# Vectors per centre, and the most centres: the only sampled part of the index.
SHARD_VECTORS = 256
MAX_CENTRES = 1 << 16
QUERIES_AT_ONCE = 512
SEARCHES_AT_ONCE = 128
PAIRS_AT_ONCE = 1 << 16
# Vectors of one home that are compared at once.
BLOCK_VECTORS = 512


def _matrix(column) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in column])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def robust_prune(vectors: np.ndarray, degree: int, slack: float, candidates: int = 64) -> list[np.ndarray]:
    """For each vector its closest neighbours, without those that a kept one is much closer to."""
    count = min(candidates, len(vectors) - 1)
    out = []
    for at in range(0, len(vectors), QUERIES_AT_ONCE):
        near = vectors[at : at + QUERIES_AT_ONCE] @ vectors.T
        own = np.arange(len(near))
        near[own, at + own] = -np.inf
        if not count:
            return [np.zeros(0, dtype=np.int64)] * len(vectors)
        order = np.argpartition(-near, count - 1, axis=1)[:, :count]
        order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, 1), axis=1), 1)
        apart = 1 - np.take_along_axis(near, order, 1)
        between = 1 - np.einsum("qid,qjd->qij", vectors[order], vectors[order])
        alive = np.ones(order.shape, dtype=bool)
        kept = np.zeros(order.shape, dtype=bool)
        for k in range(count):
            take = alive[:, k] & (kept.sum(axis=1) < degree)
            kept[:, k] = take
            alive &= ~(take[:, None] & (slack * between[:, k] <= apart))
        out += [o[k] for o, k in zip(order, kept, strict=True)]
    return out


def _products(vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of the vectors at `left` and `right`, pair by pair, in slices of bounded size."""
    cuts = range(0, len(left), PAIRS_AT_ONCE)
    return np.concatenate([np.zeros(0, dtype=vectors.dtype), *(
        np.einsum("ij,ij->i", vectors[left[k : k + PAIRS_AT_ONCE]], vectors[right[k : k + PAIRS_AT_ONCE]]) for k in cuts)])


def range_search(vectors: np.ndarray, bounds: np.ndarray, neighbours: np.ndarray, threshold: float,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of vectors with a cosine of at least `threshold`.

    The neighbours of vector i are `neighbours[bounds[i]:bounds[i + 1]]`. Each query
    expands its best vector `beam` times, and then all vectors within range until no
    new one turns up.
    """
    m = len(vectors)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    single = vectors.astype(np.float32)
    queries, found = [], []
    for at in range(0, m, SEARCHES_AT_ONCE):
        own = np.arange(at, min(at + SEARCHES_AT_ONCE, m))
        # Similarity of every vector seen so far; `open_` keeps those not yet expanded.
        seen = np.full(len(own) * m, -np.inf, dtype=np.float32)
        seen[medoid::m] = single[own] @ single[medoid]
        open_, turn = seen.copy(), np.zeros(len(seen), dtype=np.int32)
        for step in range(beam + m):
            if step < beam:
                place = np.arange(len(own)) * m + open_.reshape(-1, m).argmax(axis=1)
                place = place[np.isfinite(open_[place])]
            else:
                place = np.flatnonzero(open_ >= threshold - 0.02)
                if not len(place):
                    break
            open_[place] = -np.inf
            row, node = np.divmod(place, m)
            size = bounds[node + 1] - bounds[node]
            edge = np.repeat(bounds[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
            new = np.repeat(row * m, size) + neighbours[edge]
            new = new[~np.isfinite(seen[new])]
            # Of a vector reached over several edges at once, keep one.
            order = np.arange(len(new), dtype=np.int32)
            turn[new] = order
            new = new[turn[new] == order]
            seen[new] = open_[new] = _products(single, own[new // m], new % m)
        row, column = np.divmod(np.flatnonzero(seen >= threshold - 1e-4), m)
        exact = _products(vectors, own[row], column) >= threshold
        queries.append(own[row[exact]])
        found.append(column[exact])
    return np.concatenate(queries), np.concatenate(found)


def _classes(rows: DataFrame, id: str, vector: str) -> tuple[DataFrame, DataFrame]:
    """All rows with the smallest id of their equal vectors, and one row per usable class."""
    value = F.col(vector).cast("array<double>")
    usable = F.coalesce(F.col(id).isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = rows.select(F.col(id).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    classes = written(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    return rows, classes


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, a row of its connected part (-1: no links)."""
    rows, columns = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for root in np.flatnonzero(near.any(axis=1)):
        if rows[root] >= 0:
            continue
        rows[root], fresh = root, np.array([root])
        while len(fresh):
            reached = np.flatnonzero(near[fresh].any(axis=0) & (columns < 0))
            columns[reached] = root
            fresh = np.flatnonzero(near[:, reached].any(axis=1) & (rows < 0))
            rows[fresh] = root
    return rows, columns


def _shards(classes: DataFrame, kind: str, overlap: int) -> DataFrame:
    """Every class in its `overlap` nearest shards, with the nearest one as its home."""
    spark = classes.sparkSession
    n = classes.count()
    wanted = min(max(1, n // SHARD_VECTORS), MAX_CENTRES)
    sample = classes.orderBy(F.xxhash64("vector"), "first").limit(wanted).select("vector").toPandas()["vector"]
    by_size: dict[int, np.ndarray] = {size: _matrix(v for v in sample if len(v) == size) for size in {len(v) for v in sample}}
    shared = spark.sparkContext.broadcast(by_size)

    def assign(batch: pa.RecordBatch):
        out = {"first": [], "copies": [], "vector": [], "shard": [], "home": []}
        ids, copies = batch.column(0), batch.column(1)
        vectors = batch.column(2).to_pylist()
        for size in {len(v) for v in vectors}:
            own = np.array([i for i, v in enumerate(vectors) if len(v) == size])
            centres = shared.value.get(size)
            if centres is None:  # a length without a centre of its own is one shard
                shard = np.zeros((len(own), 1), dtype=np.int64)
            else:
                near = _matrix(vectors[i] for i in own) @ centres.T
                k = min(overlap, near.shape[1])
                shard = np.argpartition(-near, k - 1, axis=1)[:, :k]
                # The nearest shard comes first.
                shard = np.take_along_axis(shard, np.argsort(-np.take_along_axis(near, shard, 1), axis=1), 1)
            row = np.repeat(own, shard.shape[1])
            out["first"] += ids.take(pa.array(row)).to_pylist()
            out["copies"] += copies.take(pa.array(row)).to_pylist()
            out["vector"] += [vectors[i] for i in row]
            out["shard"] += (shard.ravel() + size * MAX_CENTRES).tolist()
            out["home"] += (np.repeat(shard[:, 0], shard.shape[1]) + size * MAX_CENTRES).tolist()
        yield out

    return written(map_batches(classes.select("first", "copies", "vector"), assign,
                               f"first {kind}, copies bigint, vector array<double>, shard bigint, home bigint"))


def _leads(shards: DataFrame, kind: str, threshold: float, degree: int, slack: float, beam: int) -> DataFrame:
    """(first, leads): the homes of all vectors that searches within the shards link to a class, its own included."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["first"].to_numpy()
        lists = robust_prune(_matrix(rows["vector"]), degree, slack)
        source = np.repeat(np.arange(len(ids)), [len(x) for x in lists])
        target = np.concatenate([np.zeros(0, dtype=np.int64), *lists])
        return pd.DataFrame({"first": np.concatenate((ids[source], ids[target])), "next": np.concatenate((ids[target], ids[source]))})

    edges = shards.groupBy("shard").applyInPandas(build, f"first {kind}, next {kind}").distinct()
    graph = written(edges.groupBy("first").agg(F.collect_list("next").alias("next")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first")
        ids = rows["first"].to_numpy()
        lists = []
        for own in rows["next"]:
            own = np.asarray(own if own is not None else [], dtype=ids.dtype)
            place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            lists.append(place[ids[place] == own])
        bounds = np.concatenate(([0], np.cumsum([len(own) for own in lists])))
        query, found = range_search(_matrix(rows["vector"]), bounds, np.concatenate(lists), threshold, beam)
        homes, home = np.unique(rows["home"].to_numpy(), return_inverse=True)
        own = np.arange(len(ids))
        lead = np.zeros((len(ids), len(homes)), dtype=bool)
        lead[query, home[found]] = lead[own, home] = True
        query, found = np.nonzero(lead)
        return pd.DataFrame({"first": ids[query], "lead": homes[found]})

    found = shards.join(graph, "first", "left").groupBy("shard").applyInPandas(search, f"first {kind}, lead bigint")
    return found.groupBy("first").agg(F.collect_set("lead").alias("leads"))


def _compare(pairs: DataFrame, blocks: DataFrame, kind: str, threshold: float) -> DataFrame:
    """All links between the vectors of two homes, for each pair (a, b) of homes, a <= b.

    `ids` are the linked classes, `others` how many vectors each is linked to and `roots` a
    class of its connected part; `from_a` and `from_b` are the homes that what was found
    leads to.
    """

    def unit(data: bytes, count: int) -> np.ndarray:
        return np.frombuffer(data).reshape(count, -1)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in rows.to_dict("records"):
            left, right = np.asarray(r["ids_a"]), np.asarray(r["ids_b"])
            near = unit(r["vectors_a"], len(left)) @ unit(r["vectors_b"], len(right)).T >= threshold
            same = r["a"] == r["b"] and r["block_a"] == r["block_b"]
            if same:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            row, column = near.any(axis=1), near.any(axis=0)
            in_row, in_column = _forest(near)
            ids, others, roots = left[row], near[row] @ np.asarray(r["copies_b"]), left[in_row[row]]
            if not same:
                ids = np.concatenate((ids, right[column]))
                others = np.concatenate((others, near.T[column] @ np.asarray(r["copies_a"])))
                roots = np.concatenate((roots, left[in_column[column]]))
            lead = lambda leads, hit: np.unique(np.concatenate([leads[k] for k in np.flatnonzero(hit)]))
            out.append((ids, others, roots, r["a"], r["b"], lead(r["leads_b"], column), lead(r["leads_a"], row)))
        return pd.DataFrame(out, columns=["ids", "others", "roots", "a", "b", "from_a", "from_b"])

    side = lambda name: blocks.select(F.col("home").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in blocks.columns if c != "home"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where("a < b OR block_a <= block_b")
            .groupBy("a", "b", "block_a", "block_b").applyInPandas(
                compare, f"ids array<{kind}>, others array<bigint>, roots array<{kind}>, a bigint, b bigint, from_a array<bigint>, from_b array<bigint>"))


def _links(classes: DataFrame, kind: str, threshold: float, overlap: int, degree: int, slack: float, beam: int) -> DataFrame:
    """(id, others, root) of linked classes, in parts: links to count up, and a class of the same group."""
    shards = _shards(classes, kind, overlap)
    leads = _leads(shards, kind, threshold, degree, slack, beam)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first")
        parts = [rows.iloc[at : at + BLOCK_VECTORS] for at in range(0, len(rows), BLOCK_VECTORS)]
        return pd.DataFrame([(p["home"].iloc[0], k, p["first"].to_numpy(), p["copies"].to_numpy(), _matrix(p["vector"]).tobytes(), p["leads"].tolist())
                             for k, p in enumerate(parts)], columns=["home", "block", "ids", "copies", "vectors", "leads"])

    blocks = written(shards.where("shard = home").join(leads, "first").groupBy("home").applyInPandas(
        block, f"home bigint, block int, ids array<{kind}>, copies array<bigint>, vectors binary, leads array<array<bigint>>"))
    ordered = lambda rows: rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = written(ordered(blocks.select(F.col("home").alias("a"), F.explode(F.array_distinct(F.flatten("leads"))).alias("b"))))
    compared, found = pairs, None
    while not pairs.isEmpty():
        now = written(_compare(pairs, blocks, kind, threshold))
        found = now if found is None else found.unionByName(now)
        reached = now.select("a", F.explode("from_a").alias("b")).unionByName(now.select(F.col("b").alias("a"), F.explode("from_b").alias("b")))
        pairs = written(ordered(reached).join(compared, ["a", "b"], "left_anti"))
        compared = compared.unionByName(pairs)
    if found is None:
        return classes.sparkSession.createDataFrame([], f"id {kind}, others bigint, root {kind}")
    return found.select(F.explode(F.arrays_zip("ids", "others", "roots")).alias("x")).select(
        F.col("x.ids").alias("id"), F.col("x.others").alias("others"), F.col("x.roots").alias("root"))


def near_vectors(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                 overlap: int = 4, degree: int = 24, slack: float = 1.2, beam: int = 24) -> DataFrame:
    """Vectors linked by a cosine of at least `threshold`, and the groups they form.

    Returns (id, n_links, component_id, kept) for every input row: the number of other
    vectors linked directly, the smallest id reachable over links (the own one
    included) and whether that is the own one. Vectors that are null, empty, all zero or
    hold null or non-finite numbers, and rows with a null id, are linked with nothing;
    so are vectors of different lengths. Ids are numbers and should be unique.
    """
    kind = rows.schema[id].dataType.simpleString()
    rows, classes = _classes(rows, id, vector)
    links = _links(classes, kind, threshold, overlap, degree, slack, beam)
    others = links.groupBy(F.col("id").alias("first")).agg(F.sum("others").alias("others"))
    group = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first")
    known = classes.join(others, "first", "left").join(group, "first", "left")
    linked = rows.join(known, "vector", "left")
    component = F.coalesce("component", "first", "id")
    return linked.select(
        F.col("id").alias(id), F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def audit_recall(rows: DataFrame, found: DataFrame, id: str = "vec_id", vector: str = "embedding",
                 threshold: float = 0.9, share: int = 100) -> DataFrame:
    """Links found and links that exist, over the vectors whose id is divisible by `share`.

    The exhaustive side compares these vectors with all others, in blocks. `found` is a
    result of `near_vectors`.
    """
    rows, classes = _classes(rows, id, vector)
    kind = rows.schema["id"].dataType.simpleString()
    # Both sides of the cogroup need keys of one type: equal values of other types hash apart.
    sixteenth = lambda column: F.pmod(F.xxhash64(column), F.lit(16)).cast("int")
    queries = rows.where(f"vector IS NOT NULL AND id % {share} = 0").withColumn("block", sixteenth("id"))
    against = classes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(15)))).withColumn("part", sixteenth("vector"))
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(15))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(left), dtype=np.int64)
        for size in {len(v) for v in left["vector"]} if len(right) else ():
            a = np.flatnonzero([len(v) == size for v in left["vector"]])
            b = np.flatnonzero([len(v) == size for v in right["vector"]])
            if len(b):
                near = _matrix(left["vector"].iloc[a]) @ _matrix(right["vector"].iloc[b]).T >= threshold
                counts[a] = near @ right["copies"].to_numpy()[b]
        return pd.DataFrame({"id": left["id"], "n": counts})

    exact = (queries.groupBy("block", "part").cogroup(against.groupBy("block", "part")).applyInPandas(compare, f"id {kind}, n bigint")
             .groupBy("id").agg((F.sum("n") - 1).alias("exact")))
    return exact.join(found.select(F.col(id).alias("id"), "n_links"), "id").agg(
        F.sum("n_links").alias("found"), F.sum("exact").alias("existing"))
