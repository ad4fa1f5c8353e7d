"""Exact and cell-probing nearest-message search.

Exact search compares every query with every vector, so it is written as a
blocked matrix product: queries and vectors are cut into blocks, each is sent to
every block of the other side, and one task multiplies one pair of blocks and
keeps only its local top k per query. Blocks are as large as a task can hold, so
that rows are copied few times.

Products are first computed in single precision. What could still enter a query's
list, given the largest possible rounding error, is computed again in double.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIT_SCHEMA = "qid string, hit_seq bigint, hit_user_id string, similarity double"

# Most rows of a task: about 100 MB of vectors of 64 floats with their ids.
VECTOR_BLOCK_ROWS = 1 << 18
QUERY_BLOCK_ROWS = 1 << 16
# Rows multiplied at once inside a task, vectors between two updates of the lists, and pairs computed again at once.
QUERY_TILE = 512
VECTOR_TILE = 1024
VECTOR_STEP = 1 << 15
EXACT_PAIRS = 1 << 15
# Pairs of blocks per core, so that cores finish at about the same time.
BLOCKS_PER_CORE = 2
PARTITIONS_PER_CORE = 16


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float32, copy=False).reshape(len(column), -1)


def _dots(a: np.ndarray, rows: np.ndarray, b: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Products of chosen pairs in double; equal vectors get equal ones."""
    out = np.empty(len(rows))
    for at in range(0, len(rows), EXACT_PAIRS):
        part = slice(at, at + EXACT_PAIRS)
        out[part] = np.einsum("ij,ij->i", a[rows[part]].astype(np.float64), b[columns[part]].astype(np.float64))
    return out


def _near(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(query row, vector row) of the pairs whose product reaches the query's least one."""
    row, column = np.divmod(np.flatnonzero(queries @ vectors[start:end].T >= least), end - start)
    return row, start + column


def nearest(queries: np.ndarray, vectors: np.ndarray, seqs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, similarity) of each query's k best vectors, ties by seq, best first."""
    row, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    score, least = np.zeros(0), np.full((len(queries), 1), -np.inf, dtype=np.float32)
    longest = [math.sqrt(np.einsum("ij,ij->i", m, m).max(initial=0)) for m in (queries, vectors)]
    # Twice the bound on the rounding error of a sum of products, which also covers that of `least`.
    slack = 2 * (queries.shape[1] + 2) * 2.0**-24 * longest[0] * longest[1]
    start, size = 0, max(k, 64)
    while start < len(vectors):
        end = min(start + size, len(vectors))
        near = [_near(queries, vectors, least, at, min(at + VECTOR_TILE, end)) for at in range(start, end, VECTOR_TILE)]
        new_row, new_found = (np.concatenate(c) for c in zip(*near, strict=True))
        row, found = np.concatenate((row, new_row)), np.concatenate((found, new_found))
        score = np.concatenate((score, _dots(queries, new_row, vectors, new_found)))
        order = np.lexsort((seqs[found], -score, row))
        row, found, score = row[order], found[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == k - 1
        least[row[last], 0] = score[last] - slack
        row, found, score = row[rank < k], found[rank < k], score[rank < k]
        start, size = end, min(2 * size, VECTOR_STEP)
    return row, found, score


def block_pair(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Local top k of one block of queries (qid, embedding, k) and one of vectors (seq, user_id, embedding)."""
    parts = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        q, v = _matrix(queries["embedding"]), _matrix(vectors["embedding"])
        seqs, own_k = vectors["seq"].to_numpy(), queries["k"].to_numpy()
        for start in range(0, len(q), QUERY_TILE):
            row, found, score = nearest(q[start : start + QUERY_TILE], v, seqs, k)
            kept = np.arange(len(row)) - np.searchsorted(row, row) < own_k[start + row]
            parts.append((start + row[kept], found[kept], score[kept]))
    row, found, score = (np.concatenate(c) for c in zip(*parts, strict=True))
    hits = vectors.select(["seq", "user_id"]).take(pa.array(found))
    return pa.table({"qid": queries["qid"].take(pa.array(row)), "hit_seq": hits["seq"], "hit_user_id": hits["user_id"],
                     "similarity": score})


def block_hits(queries: DataFrame, vectors: DataFrame, k: int, *blocks: str) -> DataFrame:
    """Local top k of every pair of blocks, which both sides name in the columns `blocks`."""
    # A fixed number of partitions: merged by size, as adaptive execution does, few cores would do most products.
    tasks = PARTITIONS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    placed = lambda df, *columns: df.select(*columns, *blocks).repartition(tasks, *blocks).groupBy(*blocks)
    return (placed(queries, "qid", "embedding", "k").cogroup(placed(vectors, "seq", "user_id", "embedding"))
            .applyInArrow(lambda q, v: block_pair(q, v, k), HIT_SCHEMA))


def block_counts(n_queries: int, n_vectors: int, parallelism: int) -> tuple[int, int]:
    """Numbers of query and vector blocks that bound a task's memory and, for all but small inputs, occupy all cores."""
    bq, bv = max(1, math.ceil(n_queries / QUERY_BLOCK_ROWS)), max(1, math.ceil(n_vectors / VECTOR_BLOCK_ROWS))
    wanted = BLOCKS_PER_CORE * parallelism
    # Long blocks of vectors are searched faster, so queries are cut first.
    bq = max(bq, min(math.ceil(wanted / bv), n_queries // 256))
    return bq, max(bv, min(math.ceil(wanted / bq), n_vectors // 16384))


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int, n_queries: int | None = None,
                n_vectors: int | None = None, per_query_k: bool = False) -> DataFrame:
    """Exact cosine top k of unit vectors.

    queries: (qid string, embedding array<float>); vectors: (seq, user_id,
    embedding). Returns qid, hit_rank, hit_seq, hit_user_id, similarity.
    With per_query_k, queries carry an int column `k` (at most `k`) and each
    gets its own number of hits.
    """
    spark = queries.sparkSession
    if n_queries is None:
        n_queries = queries.count()
    if n_vectors is None:
        n_vectors = vectors.count()
    bq, bv = block_counts(n_queries, n_vectors, spark.sparkContext.defaultParallelism)
    each = lambda n: F.explode(F.sequence(*(F.lit(i).cast("bigint") for i in (0, n - 1))))
    q = queries.select(
        "qid", "embedding", (F.col("k").cast("int") if per_query_k else F.lit(k)).alias("k"),
        F.pmod(F.xxhash64("qid"), F.lit(bq)).alias("qb"),
        each(bv).alias("vb"),
    )
    v = vectors.select(
        "seq", "user_id", "embedding",
        each(bq).alias("qb"),
        F.pmod(F.xxhash64("seq"), F.lit(bv)).alias("vb"),
    )
    return rank_hits(block_hits(q, v, k, "qb", "vb"), k)


def rank_hits(cands: DataFrame, k: int) -> DataFrame:
    """Keep the k best candidates per query, numbered from 1."""
    w = Window.partitionBy("qid").orderBy(F.desc("similarity"), F.asc("hit_seq"))
    return (
        cands.withColumn("hit_rank", F.row_number().over(w))
        .filter(F.col("hit_rank") <= k)
        .select("qid", F.col("hit_rank").cast("int"), "hit_seq", "hit_user_id", "similarity")
    )
