"""Readers of the raw input tables.

Every table is one Parquet dataset named `<name>.parquet` under a source
folder. Readers only select columns; Catalyst prunes them further and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INBOUND_MESSAGES = "inbound_messages"
RAW_PAYLOADS = "raw_payloads"
MESSAGE_VECTORS = "message_vectors"
RUN_LOG = "run_log"
SESSION_WRITES = "session_writes"
RESPONSE_LOG = "response_log"
CAMPAIGN_FEEDBACK = "campaign_feedback"

# DDL schemas of the raw tables, used when they are read as streams.
INBOUND_SCHEMA = (
    "seq bigint, run_id string, received_at timestamp, user_id string, message string, "
    "campaign_id string, intent string, channel string, timestamp string, "
    "message_id string, lineage_id string"
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table from a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def inbound_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, INBOUND_MESSAGES)


def raw_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RAW_PAYLOADS)


def message_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, MESSAGE_VECTORS)


def run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RUN_LOG)


def session_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SESSION_WRITES)


def response_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RESPONSE_LOG)


def campaign_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CAMPAIGN_FEEDBACK)
