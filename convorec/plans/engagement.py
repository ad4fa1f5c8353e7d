"""Summary, popularity and audit jobs over accepted interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.functions.text import utc_date
from convorec.operators import engagement as eng
from convorec.operators.interactions import clean_interactions
from convorec.operators.validate import accepted_arrivals
from convorec.plans.common import Inputs


def interaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair summary; writes the summary table and returns it."""
    inp = Inputs(spark, source_dir)
    inp.store.write(inp.summary.select(*eng.SUMMARY_COLUMNS), "interaction_summary")
    return inp.store.read("interaction_summary").select(*eng.SUMMARY_COLUMNS)


def campaign_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted interactions per campaign over all users."""
    return Inputs(spark, source_dir).engagement


def recency_decay_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: interactions weighted by age with a seven-day half-life, as of the latest arrival."""
    inp = Inputs(spark, source_dir)
    return eng.recency_decay_scores(inp.interactions, as_of=inp.latest_arrival)


def user_activity_ttl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: accepted interactions and the lifetime of their stored results."""
    return eng.user_activity_ttl(Inputs(spark, source_dir).interactions)


def campaign_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and campaign: interactions and distinct users."""
    return eng.campaign_daily_totals(Inputs(spark, source_dir).interactions)


def campaign_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users per campaign."""
    return eng.campaign_reach_approx(Inputs(spark, source_dir).interactions)


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs whose last-arrived message is not their latest event."""
    return eng.late_arrival_audit(Inputs(spark, source_dir).interactions)


def active_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct campaigns in the interaction summary."""
    return Inputs(spark, source_dir).interactions.agg(
        F.count_distinct("campaign_id").alias("active_campaigns")
    )


def top_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten campaigns with the most interactions, with distinct users."""
    s = Inputs(spark, source_dir).summary
    agg = s.groupBy("campaign_id").agg(
        F.sum("interaction_count").alias("total_interactions"), F.count_distinct("user_id").alias("unique_users")
    )
    top = agg.orderBy(F.desc("total_interactions"), F.asc("campaign_id")).limit(10)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("total_interactions"), F.asc("campaign_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "campaign_id",
                      F.col("total_interactions").cast("bigint"), "unique_users")


def known_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users of the summary, numbered in ascending order.

    The numbering is a global rank: a range shuffle sorts the users, and the
    position is each partition's offset plus the local row number, so no
    single task sees every user.
    """
    users = Inputs(spark, source_dir).interactions.select("user_id").distinct()
    from convorec.operators.ordering import global_position

    return global_position(users, "user_id").select(F.col("position").cast("bigint"), "user_id")


SUMMARY_CUT = "2026-04-01T00:00:00Z"


def merge_summary_increment(spark: SparkSession, source_dir: str, cut: str = SUMMARY_CUT) -> DataFrame:
    """Fold the arrivals from `cut` on into the stored summary and edges.

    Summary and edges are two views of one table of pair totals, so each commit
    publishes both. The first call stores the totals of the arrivals before `cut`.
    Arrivals that the stored totals cover add nothing, so a retry is safe; `cut` must
    not lie after the last merged arrival.
    """
    from convorec.operators.increments import merge_pair_states, uncovered

    inp = Inputs(spark, source_dir)
    received, cut_ts = F.col("received_at"), F.lit(cut).cast("timestamp")
    if not inp.store.exists("merged_pairs"):
        inp.store.write(eng.pair_stats(inp.interactions.filter(received < cut_ts)), "merged_pairs")
    stored = inp.store.read("merged_pairs")
    delta = eng.pair_stats(uncovered(inp.interactions.filter(received >= cut_ts), stored))
    inp.store.write(merge_pair_states(stored, delta), "merged_pairs")
    return eng.summary_from_stats(inp.store.read("merged_pairs"))


def partitioned_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the summary partitioned by last-arrival date, clustered by user, with daily campaign totals."""
    inp = Inputs(spark, source_dir)
    st = inp.pair_stats
    rows = st.select(
        "user_id", "campaign_id", "interaction_count", "last_seq", F.col("last_seen_text").alias("last_seen"),
        "channel", utc_date(F.col("last_arrival_received")).alias("last_date"),
    )
    clustered = rows.repartitionByRange("last_date", "user_id")
    cid = inp.store.write(clustered, "summary_by_date", extra_partitions=["last_date"],
                          sort_within=["last_date", "user_id"])
    totals = rows.groupBy("last_date", "campaign_id").agg(F.sum("interaction_count").alias("interaction_count"))
    inp.store.write(totals, "campaign_totals_by_date", extra_partitions=["last_date"], commit_id=cid)
    back = inp.store.read("summary_by_date", schema=(
        "user_id string, campaign_id string, interaction_count bigint, last_seq bigint, last_seen string, "
        "channel string, commit bigint, last_date date"))
    return back.select("user_id", "campaign_id", "interaction_count", "last_seq", "last_seen", "channel",
                       "last_date")


RETENTION_AS_OF = "2026-07-01T00:00:00Z"


def retention_split(spark: SparkSession, source_dir: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """Move old messages and edges from the hot tables to the archive; return the tier of each message.

    Messages are archived after 90 days, edges after 12 months. The archive is written
    first, so a stop in between leaves rows in both places but loses none.
    """
    inp = Inputs(spark, source_dir)
    as_of_ts = F.lit(as_of).cast("timestamp")
    msg_cut = as_of_ts - F.expr("INTERVAL 90 DAYS")
    tiered = inp.interactions.withColumn(
        "tier", F.when(F.col("received_at") < msg_cut, "archive").otherwise("hot")
    )
    edge_cut = F.timestamp_add("MONTH", F.lit(-12), as_of_ts)
    edge_time = F.coalesce(F.col("last_seen"), F.col("first_seen"))
    edges = inp.edges.withColumn("tier", F.when(edge_time < edge_cut, "archive").otherwise("hot"))
    tier = lambda rows, name: rows.filter(F.col("tier") == name).drop("tier")
    cid = inp.store.write(tier(tiered, "archive"), "interactions_archive")
    inp.store.write(tier(edges, "archive"), "edges_archive", commit_id=cid)
    inp.store.write(tier(tiered, "hot"), "interactions", key="run_id", commit_id=cid, replaces_all=True)
    inp.store.write(tier(edges, "hot"), "edges", commit_id=cid)
    return tiered.select("seq", "run_id", "tier")


def campaign_intent_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and intent: accepted interactions and their share of the campaign's total."""
    from pyspark.sql import Window

    inter = Inputs(spark, source_dir).interactions
    counts = inter.groupBy("campaign_id", "intent").agg(F.count("*").alias("interactions"))
    total = F.sum("interactions").over(Window.partitionBy("campaign_id"))
    return counts.withColumn("share", (F.col("interactions") / total).cast("double"))


def user_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cleaned channel: accepted interactions and share of the user's total."""
    from pyspark.sql import Window

    inter = Inputs(spark, source_dir).interactions
    counts = inter.groupBy("user_id", "channel").agg(F.count("*").alias("interactions"))
    total = F.sum("interactions").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", (F.col("interactions") / total).cast("double"))


def campaign_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every pair of campaigns with users in common: how many, and their share of both audiences."""
    return eng.campaign_overlap(Inputs(spark, source_dir).edges)
