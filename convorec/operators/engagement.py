"""Per-pair and per-campaign engagement aggregates.

One shuffle on (user_id, campaign_id) yields both the interaction summary and
the weighted User -> Campaign edges, since an edge's weight is the pair's
interaction count. Aggregates are partial (map-side) first, so a hot user or
campaign collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convorec.functions.text import utc_date

PAIR = ["user_id", "campaign_id"]

SUMMARY_COLUMNS = ("user_id", "campaign_id", "interaction_count", "first_seq", "last_seq", "last_seen", "channel")
SUMMARY_SCHEMA = (
    "user_id string, campaign_id string, interaction_count bigint, first_seq bigint, last_seq bigint, "
    "last_seen string, channel string"
)
EDGE_COLUMNS = ("user_id", "campaign_id", "weight", "first_seen", "last_seen", "first_seq", "last_seq", "lineage_id")
EDGE_SCHEMA = (
    "user_id string, campaign_id string, weight bigint, first_seen timestamp, last_seen timestamp, "
    "first_seq bigint, last_seq bigint, lineage_id string"
)


def pair_stats(interactions: DataFrame, *also_by: str) -> DataFrame:
    """All per-pair aggregates over cleaned interactions (one row per seq), split by further columns if named."""
    return interactions.groupBy(*also_by, *PAIR).agg(
        F.count("*").alias("interaction_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("timestamp", "seq").alias("last_seen_text"),
        F.min_by("channel", "seq").alias("channel"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_received"),
        F.max_by("received_at", "seq").alias("last_arrival_received"),
        F.min_by("lineage_id", "seq").alias("lineage_id"),
    )


def summary_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        *PAIR, "interaction_count", "first_seq", "last_seq",
        F.col("last_seen_text").alias("last_seen"), "channel",
    )


def edges_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        *PAIR,
        F.col("interaction_count").alias("weight"),
        "first_seen",
        F.when(F.col("interaction_count") > 1, F.col("last_received")).alias("last_seen"),
        "first_seq", "last_seq", "lineage_id",
    )


def interaction_summary(interactions: DataFrame) -> DataFrame:
    """Per pair: count, seq range, last-arrived timestamp text, first-arrived channel."""
    return summary_from_stats(pair_stats(interactions))


def engaged_with_edges(interactions: DataFrame) -> DataFrame:
    """Weighted User -> Campaign edges with first lineage id and arrival times."""
    return edges_from_stats(pair_stats(interactions))


def campaign_engagement(interactions: DataFrame) -> DataFrame:
    """Global popularity: accepted interactions per campaign."""
    return interactions.groupBy("campaign_id").agg(F.count("*").alias("engagement_score"))


def engagement_from_stats(stats: DataFrame) -> DataFrame:
    """Campaign popularity as the sum of its pairs' interaction counts (pairs are few per arrival)."""
    return stats.groupBy("campaign_id").agg(F.sum("interaction_count").cast("bigint").alias("engagement_score"))


def recency_decay_scores(interactions: DataFrame, as_of=None, half_life_seconds: float = 7 * 86400.0) -> DataFrame:
    """Per campaign: sum of 0.5 ** (age / half_life) over arrivals at or before as_of.

    `as_of` is a timestamp text, a Column (such as a scalar subquery, which
    Spark evaluates once) or None for the latest received_at of `interactions`.
    """
    df = interactions.select("campaign_id", "received_at")
    if as_of is None:
        as_of_col = interactions.agg(F.max("received_at")).scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    df = df.withColumn("as_of", as_of_col)
    age = F.unix_micros(F.col("as_of")) - F.unix_micros(F.col("received_at"))
    weight = F.pow(F.lit(0.5), (age / F.lit(1e6)) / F.lit(half_life_seconds))
    kept = df.filter(F.col("received_at") <= F.col("as_of"))
    return kept.groupBy("campaign_id").agg(
        F.count("*").alias("interactions"),
        F.sum(weight).alias("decayed_engagement"),
    )


def user_activity_ttl(interactions: DataFrame, active_threshold: int = 50,
                      active_ttl: int = 60, quiet_ttl: int = 900) -> DataFrame:
    """Per user: accepted interactions and the lifetime of their stored results."""
    agg = interactions.groupBy("user_id").agg(F.count("*").alias("interactions"))
    ttl = F.when(F.col("interactions") >= active_threshold, active_ttl).otherwise(quiet_ttl)
    return agg.select("user_id", "interactions", ttl.cast("int").alias("ttl_seconds"))


def campaign_daily_totals(interactions: DataFrame) -> DataFrame:
    """Per UTC day and campaign: interactions and distinct users."""
    return (
        interactions.select(utc_date(F.col("received_at")).alias("day"), "campaign_id", "user_id")
        .groupBy("day", "campaign_id")
        .agg(F.count("*").alias("interactions"), F.count_distinct("user_id").alias("users"))
    )


def campaign_reach_approx(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per campaign: HyperLogLog++ estimate of distinct users, capped by the exact interactions."""
    agg = interactions.groupBy("campaign_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count("*").alias("interactions"),
    )
    return agg.select("campaign_id", F.least("approx_users", "interactions").alias("approx_users"), "interactions")


def late_arrival_audit(interactions: DataFrame) -> DataFrame:
    """Pairs whose last-arrived event time is earlier than their greatest event time."""
    agg = interactions.groupBy(*PAIR).agg(
        F.max_by("event_time", "seq").alias("last_arrived_time"),
        F.max("event_time").alias("max_event_time"),
    )
    lag = F.floor((F.unix_micros("max_event_time") - F.unix_micros("last_arrived_time")) / F.lit(1e6))
    return agg.filter(F.col("last_arrived_time") < F.col("max_event_time")).select(
        *PAIR, "last_arrived_time", "max_event_time", lag.cast("bigint").alias("lag_seconds"),
    )


def campaign_overlap(edges: DataFrame) -> DataFrame:
    """Users in common for every pair of campaigns that share any.

    Users with the same set of campaigns are counted first, so each set is paired up once
    however many users have it. A set is at most as long as the list of campaigns.
    """
    pairs = edges.select("user_id", "campaign_id").distinct()
    sets = pairs.groupBy("user_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
    sets = sets.filter(F.size("campaigns") > 1).groupBy("campaigns").agg(F.count("*").alias("n"))
    first = sets.select("n", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
    both = first.select("n", "campaign_a", F.explode(F.slice("campaigns", F.col("at") + 2, F.size("campaigns"))).alias("campaign_b"))
    shared = both.groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared_users"))
    users = pairs.groupBy("campaign_id").agg(F.count("*").alias("n"))
    named = lambda side: users.select(F.col("campaign_id").alias(f"campaign_{side}"), F.col("n").alias(f"users_{side}"))
    return shared.join(named("a"), "campaign_a").join(named("b"), "campaign_b").select(
        "campaign_a", "campaign_b", "users_a", "users_b", "shared_users",
        (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("overlap"))
