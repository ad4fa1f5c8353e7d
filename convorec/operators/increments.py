"""Merging a new batch's per-pair aggregates into stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "campaign_id"]


def merge_pair_states(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two pair_stats tables: counts add, first-* come from the earlier side.

    Both sides are keyed by pair, so this is one full outer join; a pair only
    on one side keeps that side's row. Arrivals already covered by the stored
    state (seq at or below its last_seq) must be removed from `delta` first
    (see `uncovered`).
    """
    o = old.alias("o")
    d = delta.alias("d")
    j = o.join(d, PAIR, "full_outer")

    def pick_first(c):
        return F.when(F.col("o.first_seq").isNull(), F.col(f"d.{c}")).when(
            F.col("d.first_seq").isNull(), F.col(f"o.{c}")
        ).when(F.col("o.first_seq") <= F.col("d.first_seq"), F.col(f"o.{c}")).otherwise(F.col(f"d.{c}"))

    def pick_last(c):
        return F.when(F.col("o.last_seq").isNull(), F.col(f"d.{c}")).when(
            F.col("d.last_seq").isNull(), F.col(f"o.{c}")
        ).when(F.col("o.last_seq") >= F.col("d.last_seq"), F.col(f"o.{c}")).otherwise(F.col(f"d.{c}"))

    return j.select(
        *PAIR,
        (F.coalesce(F.col("o.interaction_count"), F.lit(0)) + F.coalesce(F.col("d.interaction_count"), F.lit(0)))
        .alias("interaction_count"),
        F.least("o.first_seq", "d.first_seq").alias("first_seq"),
        F.greatest("o.last_seq", "d.last_seq").alias("last_seq"),
        pick_last("last_seen_text").alias("last_seen_text"),
        pick_first("channel").alias("channel"),
        F.least("o.first_seen", "d.first_seen").alias("first_seen"),
        F.greatest("o.last_received", "d.last_received").alias("last_received"),
        pick_last("last_arrival_received").alias("last_arrival_received"),
        pick_first("lineage_id").alias("lineage_id"),
    )


def uncovered(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Arrivals of a batch that the stored pair state does not already cover.

    An arrival is covered when its pair's stored last_seq is at or above its
    seq, so replaying a merged batch adds nothing.
    """
    covered = stored.select(*PAIR, F.col("last_seq").alias("_covered_to"))
    j = batch.join(covered, PAIR, "left")
    return j.filter(F.col("_covered_to").isNull() | (F.col("seq") > F.col("_covered_to"))).drop("_covered_to")


def add_up_pair_stats(parts: DataFrame) -> DataFrame:
    """One pair_stats row per pair from the rows of separate batches, in whatever order they came."""
    return parts.groupBy(*PAIR).agg(
        F.sum("interaction_count").alias("interaction_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_seen_text", "last_seq").alias("last_seen_text"),
        F.min_by("channel", "first_seq").alias("channel"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_received").alias("last_received"),
        F.max_by("last_arrival_received", "last_seq").alias("last_arrival_received"),
        F.min_by("lineage_id", "first_seq").alias("lineage_id"),
    )
