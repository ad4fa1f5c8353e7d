"""The run ledger and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.operators.ordering import global_position

LEDGER_COLUMNS = ("run_id", "started_at", "finished_at", "records_in", "records_ok", "records_dlq", "status")


def run_ledger(run_log: DataFrame) -> DataFrame:
    """Current entry per run: the latest finish entry, else the latest start entry.

    The choice is by entry id, not by logged_at, since clocks may skew.
    """
    entries = run_log.dropDuplicates(["entry_id"])
    order = F.struct(F.col("finished_at").isNotNull(), F.col("entry_id"))
    cur = entries.groupBy("run_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in LEDGER_COLUMNS[1:]]), order).alias("e")
    )
    return cur.select("run_id", *[F.col(f"e.{c}").alias(c) for c in LEDGER_COLUMNS[1:]])


def run_kpis(ledger: DataFrame) -> DataFrame:
    """One row: runs, accepted and rejected totals (0 on an empty ledger)."""
    return ledger.agg(
        F.count("*").alias("total_runs"),
        F.coalesce(F.sum("records_ok"), F.lit(0)).cast("bigint").alias("total_ok"),
        F.coalesce(F.sum("records_dlq"), F.lit(0)).cast("bigint").alias("total_dlq"),
    )


def recent_runs(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The n latest-started runs with a display label."""
    order = [F.desc("started_at"), F.asc("run_id")]
    top = ledger.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "run_id",
        F.concat(F.substring("run_id", 1, 8), F.lit("...")).alias("run_label"),
        *LEDGER_COLUMNS[1:],
    )


def run_health(ledger: DataFrame, lookback: int = 5) -> DataFrame:
    """Flag throughput drops and reject spikes against the previous finished runs.

    Runs are numbered across partitions, and each sends its counts to the runs
    that follow it, so no task has to sort the whole ledger.
    """
    done = ledger.filter(F.col("status") != "running").select(
        "run_id", "started_at", "records_ok", "records_dlq", F.struct("started_at", "run_id").alias("_order"))
    done = global_position(done, "_order", "_at")
    before = done.select(
        F.explode(F.sequence(F.col("_at") + 1, F.col("_at") + lookback)).alias("_at"), "records_ok", "records_dlq",
    ).groupBy("_at").agg(F.avg("records_ok").alias("prev_ok_mean"), F.avg("records_dlq").alias("prev_dlq_mean"))
    out = done.join(before, "_at", "left").drop("_at", "_order")
    return out.withColumn(
        "throughput_drop", F.coalesce(F.col("records_ok") < 0.5 * F.col("prev_ok_mean"), F.lit(False))
    ).withColumn(
        "reject_spike", F.coalesce(F.col("records_dlq") > 2 * F.col("prev_dlq_mean"), F.lit(False))
    )
