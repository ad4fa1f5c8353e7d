"""Message-vector preparation: anomaly flags, unit vectors, query vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.functions.vectors import DIMENSION, EMPTY_NORM, anomaly_reason, l2_norm, scale_to_unit

VECTOR_STORE_COLUMNS = ("seq", "user_id", "message_id", "lineage_id", "embedding")
VECTOR_STORE_SCHEMA = "seq bigint, user_id string, message_id string, lineage_id string, embedding array<float>"


def distinct_vectors(message_vectors: DataFrame) -> DataFrame:
    """One row per seq; rows equal in seq are identical copies."""
    return message_vectors.dropDuplicates(["seq"])


def with_vector_checks(vectors: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Add norm, unit, anomaly and reason columns."""
    norm = l2_norm(F.col("embedding"))
    return (
        vectors.withColumn("norm", norm)
        .withColumn("reason", anomaly_reason(F.col("embedding"), F.col("norm"), dim))
        .withColumn("anomaly", F.col("reason").isNotNull())
        .withColumn("unit", scale_to_unit(F.col("embedding"), F.col("norm")))
    )


def flag_empty_embeddings(message_vectors: DataFrame, dim: int = DIMENSION) -> DataFrame:
    return with_vector_checks(distinct_vectors(message_vectors), dim).select("seq", "anomaly", "reason")


def normalize_vectors(message_vectors: DataFrame) -> DataFrame:
    return with_vector_checks(distinct_vectors(message_vectors)).select("seq", "norm", "unit")


def usable_vectors(message_vectors: DataFrame, accepted: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """The vector store: unit vectors of accepted arrivals whose stored vector is usable.

    user_id and run_id come from the arrival. Vectors of rejected or unknown
    arrivals and anomalous vectors are left out.
    """
    checked = with_vector_checks(distinct_vectors(message_vectors), dim).filter(~F.col("anomaly"))
    arrivals = accepted.select("seq", "user_id", "run_id")
    return checked.select("seq", "message_id", "lineage_id", F.col("unit").alias("embedding")).join(
        arrivals, "seq", "inner"
    ).select("seq", "user_id", "message_id", "lineage_id", "embedding", "run_id")


def require_dimension(vectors: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Fail the job if any vector does not have `dim` elements."""
    return vectors.withColumn(
        "embedding",
        F.when(F.size("embedding") == dim, F.col("embedding")).otherwise(
            F.raise_error(F.concat(F.lit(f"vector length is not {dim} for seq "), F.col("seq").cast("string")))
        ),
    )


def latest_message_vectors(store: DataFrame) -> DataFrame:
    """Per user: the unit vector of their largest-seq usable message."""
    latest = store.groupBy("user_id").agg(F.max_by(F.struct("seq", "embedding"), "seq").alias("v"))
    return latest.select("user_id", F.col("v.seq").alias("seq"), F.col("v.embedding").alias("embedding"))


def user_mean_embeddings(store: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Per user: the mean of their unit vectors rescaled to unit length (zeros below 1e-6)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    agg = store.select("user_id", array_to_vector("embedding").alias("v")).groupBy("user_id").agg(
        Summarizer.mean(F.col("v")).alias("mean"), F.count("*").alias("n_vectors")
    )
    mean = vector_to_array(F.col("mean"), "float64")
    norm = F.sqrt(F.aggregate(mean, F.lit(0.0), lambda a, x: a + x * x))
    unit = F.when(norm < EMPTY_NORM, F.transform(mean, lambda x: F.lit(0.0).cast("float"))).otherwise(
        F.transform(mean, lambda x: (x / norm).cast("float"))
    )
    return agg.select("user_id", "n_vectors", unit.alias("embedding"))


def embedding_anomaly_summary(message_vectors: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per run: matched vectors and anomalous ones."""
    flags = flag_empty_embeddings(message_vectors)
    runs = arrivals.select("seq", "run_id")
    matched = flags.join(runs, "seq", "inner")
    agg = matched.groupBy("run_id").agg(
        F.count("*").alias("vectors"), F.count_if(F.col("anomaly")).alias("anomalies")
    )
    return agg.select("run_id", "vectors", "anomalies",
                      (F.col("anomalies") / F.col("vectors")).cast("double").alias("anomaly_rate"))
