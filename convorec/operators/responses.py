"""Reports over served responses and campaign feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.functions.text import utc_date


def round_half_even_exact(v):
    """Round to one decimal by the exact binary value, halves to even (like Python's round)."""
    return F.regexp_replace(F.format_number(v, 1), ",", "").cast("double")


def stage_latency(responses: DataFrame) -> DataFrame:
    """One row per stage timing of each cache-miss response, total left out."""
    misses = responses.filter(~F.col("cache_hit") & (F.size("latency_ms") > 1))
    stages = misses.select("request_id", F.explode("latency_ms").alias("stage", "ms"))
    return stages.filter(F.col("stage") != "total_ms").select(
        "request_id", "stage", round_half_even_exact(F.col("ms")).alias("ms")
    )


def recommendation_report(responses: DataFrame) -> DataFrame:
    """Export rows: one per served campaign, one placeholder row for an empty list."""
    ex = responses.select(
        "request_id", "user_id", "similar_user_ids",
        F.posexplode_outer("recommendations").alias("pos", "r"),
    )
    return ex.select(
        "request_id",
        (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("position"),
        "user_id",
        F.when(F.col("r").isNotNull(), F.concat(F.lit("#"), F.col("r.rank").cast("string"))).alias("rank_label"),
        F.col("r.campaign_id").alias("campaign_id"),
        F.col("r.engagement_score").alias("engagement_score"),
        F.col("r.graph_weight").alias("graph_weight"),
        F.size("similar_user_ids").cast("int").alias("neighbour_count"),
        F.when(F.size("similar_user_ids") > 0, F.array_join("similar_user_ids", ", ")).otherwise("none")
        .alias("neighbours"),
    )


def latency_percentiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily approximate p50/p95/p99 of total_ms by cache hit (relative rank error 1/accuracy)."""
    ok = responses.filter(F.col("total_ms").isNotNull() & ~F.isnan("total_ms"))
    agg = ok.groupBy(utc_date(F.col("requested_at")).alias("day"), "cache_hit").agg(
        F.count("*").alias("requests"),
        F.percentile_approx("total_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return agg.select("day", "cache_hit", "requests",
                      F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def cache_hit_rate(responses: DataFrame) -> DataFrame:
    agg = responses.groupBy(utc_date(F.col("requested_at")).alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("cache_hit")).alias("hits")
    )
    return agg.withColumn("hit_rate", (F.col("hits") / F.col("requests")).cast("double"))


def clean_feedback(feedback: DataFrame) -> DataFrame:
    """One row per feedback_id with the action lower-cased."""
    return feedback.dropDuplicates(["feedback_id"]).withColumn("action", F.lower("action"))


def _ctr(df: DataFrame, key: str, with_dismissals: bool) -> DataFrame:
    aggs = [
        F.count_if(F.col("action") == "impression").alias("impressions"),
        F.count_if(F.col("action") == "click").alias("clicks"),
    ]
    if with_dismissals:
        aggs.append(F.count_if(F.col("action") == "dismiss").alias("dismissals"))
    out = df.groupBy(key).agg(*aggs)
    return out.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")))


def campaign_ctr(feedback: DataFrame) -> DataFrame:
    return _ctr(clean_feedback(feedback), "campaign_id", True)


def ctr_by_rank(feedback: DataFrame, responses: DataFrame) -> DataFrame:
    """CTR by the rank a campaign was shown at, for feedback tied to a served response."""
    shown = responses.select("request_id", F.inline("recommendations")).groupBy("request_id", "campaign_id").agg(
        F.min("rank").alias("rank")
    )
    fb = clean_feedback(feedback).filter(F.col("request_id").isNotNull())
    attributed = fb.join(shown, ["request_id", "campaign_id"], "inner")
    return _ctr(attributed, "rank", False).select("rank", "impressions", "clicks", "ctr")
