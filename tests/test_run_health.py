"""Run health over many runs, against a plain window. The runs are made up for the test."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from convorec.operators.runs import run_health


def test_means_cover_the_five_runs_before_however_many_runs_there_are(spark):
    runs = spark.range(60_000).select(
        F.md5(F.col("id").cast("string")).alias("run_id"),
        F.timestamp_seconds(F.lit(1_750_000_000) + F.col("id") % 20_011).alias("started_at"),
        (F.xxhash64("id") % 1000).alias("records_ok"), (F.xxhash64("id") % 7).alias("records_dlq"),
        F.when(F.col("id") % 50 == 0, "running").otherwise("success").alias("status"), F.current_timestamp().alias("finished_at"))
    before = Window.orderBy("started_at", "run_id").rowsBetween(-5, -1)
    plain = runs.where("status <> 'running'").select(
        "run_id", F.avg("records_ok").over(before).alias("ok"), F.avg("records_dlq").over(before).alias("dlq"))
    joined = run_health(runs).join(plain, "run_id", "full")
    assert joined.count() == 58_800
    differs = ~(F.col("prev_ok_mean").eqNullSafe(F.col("ok")) & F.col("prev_dlq_mean").eqNullSafe(F.col("dlq")))
    assert joined.where(differs).count() == 0
