"""Vector-store, query-vector and nearest-message search jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.operators import search, vectors
from convorec.operators.recommend import similar_users as neighbours_from_hits
from convorec.plans.common import Inputs

# Hits searched per query and neighbours kept, as the service does: 3 x k hits for k users.
TOP_K = 5
OVERFETCH = 3
# How far, in cosine, a stored centroid may lie from the mean of its cell.
CENTROID_TOLERANCE = 5e-4
CENTROID_SCHEMA = "cell int, centroid array<float>, vectors bigint, checksum bigint"


def flag_empty_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag stored vectors that are null, of the wrong length, non-finite or empty."""
    return vectors.flag_empty_embeddings(Inputs(spark, source_dir).raw_vectors)


def normalize_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Norm and unit vector of every stored vector."""
    return vectors.normalize_vectors(Inputs(spark, source_dir).raw_vectors)


def write_message_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the vector store (per run) and return its current rows."""
    inp = Inputs(spark, source_dir)
    usable = vectors.require_dimension(vectors.usable_vectors(inp.raw_vectors, inp.accepted))
    inp.store.write(usable, "message_vectors", key="run_id")
    stored = inp.store.read("message_vectors", key="run_id")
    return stored.select(*vectors.VECTOR_STORE_COLUMNS)


def latest_message_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's query vector: the unit vector of their latest usable message."""
    inp = Inputs(spark, source_dir)
    return vectors.latest_message_vectors(inp.vector_store)


def user_mean_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's mean usable vector, rescaled to unit length."""
    return vectors.user_mean_embeddings(Inputs(spark, source_dir).vector_store)


def embedding_anomaly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: matched vectors and how many are anomalous."""
    inp = Inputs(spark, source_dir)
    from convorec.operators.validate import distinct_arrivals

    return vectors.embedding_anomaly_summary(inp.raw_vectors, distinct_arrivals(inp.inbound))


def user_hits(inp: Inputs, queries: DataFrame, k_hits: int) -> DataFrame:
    """Exact top hits per user query (user_id, embedding)."""
    q = queries.select(F.col("user_id").alias("qid"), "embedding")
    hits = search.exact_top_k(q, inp.vector_store, k_hits, n_vectors=inp.vector_count)
    return hits.withColumnRenamed("qid", "user_id")


def cosine_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most similar usable message vectors of every user's latest vector."""
    inp = Inputs(spark, source_dir)
    queries = vectors.latest_message_vectors(inp.vector_store)
    return user_hits(inp, queries, OVERFETCH * TOP_K)


def similar_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five similar users per user, from their 15 nearest message hits."""
    hits = cosine_top_k(spark, source_dir)
    return neighbours_from_hits(hits, TOP_K)


def cell_centroids(inp: Inputs, nlist: int) -> np.ndarray:
    """Centroids of the current vectors' cells, stored with a checksum of the vectors they were made for.

    While the vectors stay the same, the stored ones are returned. When they change, training
    goes on from there.
    """
    from convorec.operators import cells

    table = f"cell_centroids_{nlist}"
    now = inp.vector_store.agg(
        F.count("*").alias("vectors"), F.coalesce(F.bit_xor(F.xxhash64("seq", "embedding")), F.lit(0)).alias("checksum")).first()
    known = inp.store.read(table, empty_schema=CENTROID_SCHEMA).orderBy("cell").collect()
    start = np.array([r["centroid"] for r in known], dtype=np.float32) if known else None
    if known and (known[0]["vectors"], known[0]["checksum"]) == tuple(now):
        return start
    centroids = cells.train_cells(inp.vector_store, nlist=nlist, tolerance=CENTROID_TOLERANCE, start=start)
    rows = [(i, c.tolist(), *now) for i, c in enumerate(centroids)]
    inp.store.write(inp.spark.createDataFrame(rows, CENTROID_SCHEMA).coalesce(1), table)
    return centroids


def _cells(inp: Inputs, nlist: int):
    from convorec.operators import cells

    centroids = cell_centroids(inp, nlist)
    assigned = cells.assign_cells(inp.vector_store, centroids)
    return centroids, assigned


def cluster_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell and centroid of every usable vector, 128 cosine cells."""
    from convorec.operators.cells import NLIST

    inp = Inputs(spark, source_dir)
    _, assigned = _cells(inp, NLIST)
    return assigned.select("seq", "cell", "centroid")


def user_cell_hits(inp: Inputs, queries: DataFrame, k_hits: int, nlist: int, nprobe: int) -> DataFrame:
    from convorec.operators import cells

    centroids, assigned = _cells(inp, nlist)
    assigned = assigned.checkpoint(eager=True)
    q = queries.select(F.col("user_id").alias("qid"), "embedding")
    hits = cells.cell_top_k(q, assigned.select("seq", "user_id", "embedding", "cell"), centroids, k_hits, nprobe)
    return hits.withColumnRenamed("qid", "user_id")


def ivf_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 nearest messages per user among the 16 of 128 cells nearest the query."""
    from convorec.operators.cells import NLIST, NPROBE

    inp = Inputs(spark, source_dir)
    queries = vectors.latest_message_vectors(inp.vector_store)
    return user_cell_hits(inp, queries, OVERFETCH * TOP_K, NLIST, NPROBE)


def vector_search_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall at 15 of cell-probing search against exact search, with nlist and nprobe."""
    from convorec.operators import cells
    from convorec.operators.cells import NLIST, NPROBE

    inp = Inputs(spark, source_dir)
    queries = vectors.latest_message_vectors(inp.vector_store)
    k = OVERFETCH * TOP_K
    approx = user_cell_hits(inp, queries, k, NLIST, NPROBE).withColumnRenamed("user_id", "qid")
    exact = user_hits(inp, queries, k).withColumnRenamed("user_id", "qid")
    rec = cells.recall_at_k(approx, exact, k)
    return rec.select(F.lit(NLIST).alias("nlist"), F.lit(NPROBE).alias("nprobe"), F.lit(k).alias("k"),
                      "queries", F.col("recall").alias("recall_at_k"), "min_recall")
