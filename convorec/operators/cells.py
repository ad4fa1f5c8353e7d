"""Cosine cells over the vector store and cell-probing nearest-message search.

Cells are trained with Spark ML's KMeans (cosine distance), then refined
with Lloyd passes over all vectors until every centroid is close to the
normalised mean of its cell or the total similarity stops rising. Every vector
sits in the cell of its most similar centroid. Centroids are nlist x dim floats,
a size fixed by the parameters, so they travel to the tasks as a closure constant.

Search probes each query's nprobe most similar cells. Candidates are scored per
block: a cell with more than SUB_BLOCK_ROWS vectors, or with many queries that
probe it, is cut into several, so it cannot land in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.operators.search import QUERY_BLOCK_ROWS, block_hits, rank_hits

NLIST = 128
NPROBE = 16
SUB_BLOCK_ROWS = 32768


def _matrix(centroids: np.ndarray) -> np.ndarray:
    """Float32-rounded centroids scaled by their own norm, for cosine scoring."""
    c = centroids.astype(np.float32).astype(np.float64)
    n = np.linalg.norm(c, axis=1, keepdims=True)
    n[n == 0] = 1.0
    return c / n


def _stack(s: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in s.to_numpy()])


def assign_column(embedding, centroids: np.ndarray):
    """Cell of the most similar centroid, ties to the lower cell."""
    cm = _matrix(centroids)

    @F.pandas_udf("int")
    def assign(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype="int32")
        return pd.Series((_stack(vecs) @ cm.T).argmax(axis=1).astype("int32"))

    return assign(embedding)


def best_similarity_column(embedding, centroids: np.ndarray):
    """Cosine similarity of each vector to its most similar centroid."""
    cm = _matrix(centroids)

    @F.pandas_udf("double")
    def best(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype="float64")
        return pd.Series((_stack(vecs) @ cm.T).max(axis=1))

    return best(embedding)


def probe_column(embedding, centroids: np.ndarray, nprobe: int):
    """The nprobe most similar cells of each query, most similar first."""
    cm = _matrix(centroids)
    n = min(nprobe, len(cm))

    @F.pandas_udf("array<int>")
    def probes(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        sims = _stack(vecs) @ cm.T
        order = np.lexsort((np.tile(np.arange(cm.shape[0]), (len(sims), 1)), -sims), axis=1)[:, :n]
        return pd.Series([row.astype(np.int32).tolist() for row in order])

    return probes(embedding)


def _cell_means(vecs: DataFrame, centroids: np.ndarray) -> tuple[dict[int, np.ndarray], float]:
    """Normalised mean of each cell's vectors, and the vectors' total similarity to these means."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    cells = vecs.select(assign_column(F.col("embedding"), centroids).alias("cell"), "embedding")
    sums = cells.groupBy("cell").agg(vector_to_array(Summarizer.sum(array_to_vector("embedding"))).alias("s"))
    means, total = {}, 0.0
    for row in sums.collect():
        v = np.asarray(row["s"], dtype=np.float64)
        n = np.linalg.norm(v)
        means[int(row["cell"])] = v / n if n > 0 else v
        total += float(n)
    return means, total


def train_cells(store: DataFrame, nlist: int = NLIST, seed: int = 7, dim: int = 64,
                training_rows: int = 256 * NLIST, tolerance: float = 1e-7, start: np.ndarray | None = None) -> np.ndarray:
    """Centroids (nlist x dim), each within `tolerance` in cosine of the mean of its cell's vectors.

    KMeans trains on at most `training_rows` sampled vectors, unless `start` gives the centroids
    of an earlier state of the store. Refinement then runs over all vectors, one Spark job per
    pass, until the centroids are that close or the total similarity stops rising.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = store.select("seq", "embedding")
    n_distinct = vecs.select("embedding").distinct().count()
    k = max(1, min(nlist, n_distinct))
    if start is not None and len(start) == k:
        centroids = start.astype(np.float64)
    elif k > 1:
        total = vecs.count()
        sample = vecs if total <= training_rows else vecs.sample(fraction=training_rows / total, seed=seed)
        feats = sample.select(array_to_vector("embedding").alias("features"))
        model = KMeans(k=k, distanceMeasure="cosine", seed=seed, maxIter=20).fit(feats)
        centroids = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    else:
        centroids = np.zeros((0, dim))
    if len(centroids) < k:
        extra = vecs.select("embedding").distinct().limit(k - len(centroids)).collect()
        centroids = np.vstack([centroids.reshape(-1, dim)] + [np.asarray(r[0], dtype=np.float64)[None, :] for r in extra])
    current = _matrix(centroids)
    best, refilled = -math.inf, False
    while True:
        means, total = _cell_means(vecs, current)
        empty = [c for c in range(len(current)) if c not in means]
        if not empty and all(m @ current[c] >= 1 - tolerance for c, m in means.items()):
            break
        # Cells that stay empty after a refill have no direction left to take.
        if total <= best and (refilled or not empty):
            break
        best, refilled = total, bool(empty)
        new = current.copy()
        for c, m in means.items():
            new[c] = m
        if empty:
            scored = vecs.select("seq", "embedding", best_similarity_column(F.col("embedding"), current).alias("sim"))
            worst = scored.orderBy("sim", "seq").limit(len(empty)).collect()
            for c, r in zip(empty, worst):
                new[c] = np.asarray(r["embedding"], dtype=np.float64)
        current = _matrix(new)
    return current.astype(np.float32)


def assign_cells(store: DataFrame, centroids: np.ndarray) -> DataFrame:
    """seq, cell and the cell's centroid for every stored vector."""
    spark = store.sparkSession
    cdf = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centroids)], "cell int, centroid array<float>"
    )
    a = store.withColumn("cell", assign_column(F.col("embedding"), centroids))
    # cdf has nlist rows, a size fixed by the parameters.
    return a.join(F.broadcast(cdf), "cell", "inner")


def _cell_product(qcells: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Local top-k candidates of (qid, embedding, cell) rows against the vectors of those cells.

    Large cells are cut into blocks of vectors by seq hash, and the queries that
    probe a cell into blocks by id hash, so a cell that is large or often probed
    spreads over tasks that each hold one block of both.
    """
    count = lambda df, name: df.groupBy("cell").agg(F.count("*").alias(name))
    parts = lambda name, rows: F.greatest(F.ceil(F.coalesce(name, F.lit(0)) / rows), F.lit(1)).alias(name)
    # One row per cell, of which there are at most nlist.
    blocks = F.broadcast(count(cells, "subs").join(count(qcells, "groups"), "cell", "left").select(
        "cell", parts("subs", SUB_BLOCK_ROWS), parts("groups", QUERY_BLOCK_ROWS)))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    q = qcells.join(blocks, "cell").select("qid", "embedding", F.lit(k).alias("k"), "cell", each("subs").alias("sub"),
                                           F.pmod(F.xxhash64("qid"), "groups").alias("group"))
    v = cells.join(blocks, "cell").select("seq", "user_id", "embedding", "cell", F.pmod(F.xxhash64("seq"), "subs").alias("sub"),
                                          each("groups").alias("group"))
    return block_hits(q, v, k, "cell", "sub", "group")


def cell_top_k(queries: DataFrame, cells: DataFrame, centroids: np.ndarray, k: int,
               nprobe: int = NPROBE) -> DataFrame:
    """Top k per query among the vectors of its nprobe nearest cells.

    queries: (qid, embedding); cells: (seq, user_id, embedding, cell).
    """
    probed = queries.select("qid", "embedding",
                            F.explode(probe_column(F.col("embedding"), centroids, nprobe)).alias("cell"))
    return rank_hits(_cell_product(probed, cells, k), k)


def recall_at_k(approx: DataFrame, exact: DataFrame, k: int) -> DataFrame:
    """Mean share of each query's exact top-k hits found by the approximate search."""
    e = exact.filter(F.col("hit_rank") <= k).select("qid", "hit_seq")
    a = approx.filter(F.col("hit_rank") <= k).select("qid", "hit_seq", F.lit(1).alias("found"))
    per_q = e.join(a, ["qid", "hit_seq"], "left").groupBy("qid").agg(
        (F.count("found") / F.count("*")).alias("recall")
    )
    return per_q.agg(F.count("*").alias("queries"), F.avg("recall").alias("recall"), F.min("recall").alias("min_recall"))
