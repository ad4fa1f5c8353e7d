"""Conversation sessions as a batch: their dominant intents, and how these change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 300


def session_intents(interactions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """user_id, session_start and dominant intent of every session (see `stream_sessions`).

    The intent of most arrivals wins; among equals, the one that came up last by event time,
    then seq. Arrivals are summed up per gap-wide period first: a period never spans two
    sessions, so what one task sorts for a user is bounded by time, not by messages.
    """
    period = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000)).alias("period")
    counted = interactions.where("event_time IS NOT NULL").groupBy("user_id", period, "intent").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max(F.struct("event_time", "seq")).alias("latest"))
    periods = counted.groupBy("user_id", "period").agg(
        F.min("first").alias("first"), F.max("latest.event_time").alias("last"), F.collect_list(F.struct("intent", "n", "latest")).alias("intents"))
    user = Window.partitionBy("user_id").orderBy("period")
    before = F.lag("last").over(user)
    opens = before.isNull() | (F.col("first") > before + F.make_interval(secs=F.lit(gap_seconds)))
    placed = periods.withColumn("opened", F.when(opens, F.col("first"))).withColumn("session_start", F.last("opened", ignorenulls=True).over(user))
    intents = placed.select("user_id", "session_start", F.inline("intents")).groupBy("user_id", "session_start", "intent").agg(
        F.sum("n").alias("n"), F.max("latest").alias("latest"))
    return intents.groupBy("user_id", "session_start").agg(F.max_by("intent", F.struct("n", "latest")).alias("intent"))


def intent_shift(sessions: DataFrame) -> DataFrame:
    """Every session but a user's first, with the start and intent of the one before it."""
    user = Window.partitionBy("user_id").orderBy("session_start")
    linked = sessions.withColumn("previous_start", F.lag("session_start").over(user)).withColumn("previous_intent", F.lag("intent").over(user))
    return linked.where("previous_start IS NOT NULL").select(
        "user_id", "session_start", "previous_start", "previous_intent", "intent", (F.col("intent") != F.col("previous_intent")).alias("shifted"))
