"""Exact search for the vectors with the highest inner products, as tiled matrix products.

Queries and vectors are dealt into blocks by the hash of their id. One task multiplies a
block of queries with a block of vectors, tile by tile, and keeps the k best of each query.
These short lists are merged in a tree, a few blocks at a time, until one is left.

Components are scaled and rounded down to whole numbers, and every product is computed in
a number format that holds it exactly, so results don't depend on how work is divided.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most queries and vectors of one task, and of one product within it.
QUERY_BLOCK = 1 << 14
VECTOR_BLOCK = 1 << 16
TILE_QUERIES = 512
TILE_VECTORS = 1024
# A task gets no fewer vectors than this just to occupy more cores.
SMALL_BLOCK = 1 << 12
# Lists merged at once.
FAN_IN = 16
LONG = np.iinfo(np.int64)


def _whole_numbers(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their scaled vectors, shorter ones filled up with zeros.

    Of several rows with one id, that with the smallest vector counts.
    """
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, dtype=np.int64)
    matrix = np.zeros((len(ids), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.floor(matrix * scale)
    order = np.argsort(ids, kind="stable")
    if len(ids) and (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
    return ids[order], matrix[order]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: no partial sum exceeds the product of the two lengths."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    longest = [np.sqrt(np.einsum("ij,ij->i", m, m).max(initial=0)) for m in (queries, vectors)]
    bound = 1.01 * longest[0] * longest[1]
    kind = np.float32 if max(bound, *longest) < 1 << 24 else np.float64 if bound < 1 << 53 else np.longdouble
    return queries.astype(kind) @ vectors.astype(kind).T


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query number, id, score) of the k best vectors of each query; ids come in ascending order.

    Later vectors have greater ids, so they enter a full list only with a higher score.
    """
    row, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    score = np.zeros(0, dtype=np.float32)
    least = np.full(len(query_ids), -np.inf)
    start, size = 0, max(k, 64)
    while start < len(ids):
        products = _products(queries, vectors[start : start + size])
        better = products > least[:, None]
        better &= query_ids[:, None] != ids[start : start + size]
        new_row, column = np.nonzero(better)
        row = np.concatenate((row, new_row))
        found = np.concatenate((found, ids[start + column]))
        score = np.concatenate((score, products[new_row, column]))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, found, score = row[place < k], found[place < k], score[place < k]
        last = place[place < k] == k - 1
        least = least.astype(np.promote_types(least.dtype, score.dtype))
        least[row[last]] = score[last]
        start, size = start + size, TILE_VECTORS
    return row, found, score


def _as_long(score: np.ndarray) -> np.ndarray:
    out = np.where(score > 0, LONG.max, LONG.min)
    fits = np.abs(score) < np.longdouble(2) ** 63
    out[fits] = score[fits].astype(np.int64)
    return out


def highest_products(queries: DataFrame, rows: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding",
                     scale: int = 1024) -> DataFrame:
    """For each query, the k other rows with the highest inner product of whole-number vectors.

    Each component x counts as floor(`scale` * x). Both tables hold integer ids and arrays
    of numbers. Returns (query_id, rank from 1, `id`, score); ties go to the smaller id, and
    a query has fewer rows only where fewer others exist. Vectors that are null or hold null
    or non-finite components take no part, nor do rows with a null id. Missing components
    of shorter vectors count as zero. Of several rows with one id, one counts. Scores beyond
    the range of a long are given as its end. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def usable(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
        return named.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)

    queries, rows = usable(queries), usable(rows)
    asked, held = queries.count(), rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    query_blocks = -(-asked // QUERY_BLOCK) or 1
    blocks = max(-(-held // VECTOR_BLOCK), min(cores, -(-held // SMALL_BLOCK)), 1)

    def placed(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, asked = _whole_numbers(left, scale)
        ids, vectors = _whole_numbers(right, scale)
        block = right.column("block")[0].as_py() if len(right) else 0
        parts = []
        for at in range(0, len(query_ids) if len(ids) else 0, TILE_QUERIES):
            some = query_ids[at : at + TILE_QUERIES]
            row, found, score = _best(some, asked[at : at + TILE_QUERIES], ids, vectors, k)
            parts.append((some[row], found, _as_long(score)))
        columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, dtype=np.int64) for i in range(3)]
        return pa.table({"query_id": columns[0], "found": columns[1], "score": columns[2],
                         "block": np.full(len(columns[0]), block, dtype=np.int32)})

    best = (placed(queries, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
            .cogroup(placed(rows, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block"))
            .applyInArrow(multiply, "query_id bigint, found bigint, score bigint, block int"))
    order = [F.desc("score"), F.asc("found")]
    while True:
        blocks = -(-blocks // FAN_IN)
        best = best.withColumn("block", F.floor(F.col("block") / FAN_IN).cast("int"))
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "block").orderBy(*order))).where(F.col("rank") <= k)
        if blocks == 1:
            return best.select("query_id", "rank", F.col("found").alias(id), "score")
