"""The cleaned interaction record written for every accepted arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.functions.text import parse_event_time, stable_uuid, strip_outer_whitespace, utc_text

INTERACTION_COLUMNS = (
    "seq", "run_id", "received_at", "user_id", "message", "campaign_id", "intent", "channel",
    "timestamp", "message_id", "lineage_id", "event_time",
)

INTERACTION_SCHEMA = (
    "seq bigint, run_id string, received_at timestamp, user_id string, message string, campaign_id string, "
    "intent string, channel string, timestamp string, message_id string, lineage_id string, event_time timestamp"
)

DEFAULT_CHANNEL = "web"


def clean_interactions(accepted: DataFrame) -> DataFrame:
    """Strip the message, fill defaults and ids, and parse the event time.

    Generated ids are derived from seq, so a rerun produces the same ids.
    """
    ts = F.coalesce(F.col("timestamp"), utc_text(F.col("received_at")))
    return accepted.select(
        "seq", "run_id", "received_at", "user_id",
        strip_outer_whitespace(F.col("message")).alias("message"),
        "campaign_id", "intent",
        F.coalesce(F.col("channel"), F.lit(DEFAULT_CHANNEL)).alias("channel"),
        ts.alias("timestamp"),
        F.coalesce(F.col("message_id"), stable_uuid("message", F.col("seq"))).alias("message_id"),
        F.coalesce(F.col("lineage_id"), stable_uuid("lineage", F.col("seq"))).alias("lineage_id"),
        parse_event_time(ts).alias("event_time"),
    )
