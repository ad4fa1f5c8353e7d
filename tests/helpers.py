"""Builders of small source folders for rule tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from convorec.sources.tables import INBOUND_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrival(seq, user_id="u1", message="hello there", campaign_id="cmp_a", intent="price_check", channel="web",
            timestamp="2026-01-05T10:00:00Z", message_id=None, lineage_id=None, run_id="r1", received_at=None):
    received = received_at or (ts("2026-01-01T00:00:00") + dt.timedelta(seconds=seq))
    return (seq, run_id, received, user_id, message, campaign_id, intent, channel, timestamp, message_id, lineage_id)


def source_folder(spark, inbound_rows=None, tables: dict | None = None) -> str:
    """A fresh folder holding the given tables as `<name>.parquet`."""
    folder = tempfile.mkdtemp(prefix="convorec-case-")
    if inbound_rows is not None:
        spark.createDataFrame(inbound_rows, INBOUND_SCHEMA).write.parquet(os.path.join(folder, "inbound_messages.parquet"))
    for name, (rows, schema) in (tables or {}).items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


VECTOR_SCHEMA = ("seq bigint, user_id string, message_id string, lineage_id string, embedding array<float>, "
                 "embedded_at timestamp")
RUN_LOG_SCHEMA = ("entry_id bigint, run_id string, logged_at timestamp, started_at timestamp, finished_at timestamp, "
                  "records_in bigint, records_ok bigint, records_dlq bigint, status string")
RAW_SCHEMA = "payload_id bigint, file_name string, line_no int, received_at timestamp, payload string"
