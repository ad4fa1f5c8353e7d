"""Global ordering helpers that avoid single-partition windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.sources.store import shared_folder


def global_position(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Number rows 1..n in ascending order of a unique column without a one-task window.

    Rows are range-partitioned and sorted; per-partition counts (one row per
    partition) give each partition's offset. The numbered rows are written to the
    checkpoint folder, so that rows and counts come from one and the same split.
    """
    shared_folder(df.sparkSession)
    n_parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n_parts, order_col).withColumn("_p", F.spark_partition_id())
    local = ranged.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_p").orderBy(order_col))
    )
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_p").agg(F.max("_r").alias("_n"))
    offsets = counts.select(
        "_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    out = local.join(F.broadcast(offsets), "_p").withColumn(
        name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_r")
    )
    return out.drop("_p", "_r", "_off")
