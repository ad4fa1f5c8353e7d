"""What jobs leave in the stored tables. All messages and ids are made up for the tests."""

import json

import pytest

from convorec.plans import engagement, ingest
from convorec.plans.common import Inputs
from tests.helpers import RAW_SCHEMA, arrival, source_folder, ts


def _line(number, file, user="u1", channel="web"):
    text = json.dumps({"user_id": user, "message": "hi", "campaign_id": "c", "intent": "i", "channel": channel})
    return number, file, number, ts("2026-01-01T00:00:00"), text


def _deliver(spark, folder, lines):
    spark.createDataFrame(lines, RAW_SCHEMA).write.mode("append").parquet(f"{folder}/raw_payloads.parquet")


def test_files_count_in_any_order(spark):
    late, early = [_line(i, "late") for i in (8, 9)], [_line(i, "early", channel="email") for i in (1, 2, 3)]
    folder = source_folder(spark, None, {"raw_payloads": (late, RAW_SCHEMA)})
    ingest.ingest_message_files(spark, folder)
    _deliver(spark, folder, early)
    ingest.ingest_message_files(spark, folder)
    store = Inputs(spark, folder).store
    (row,) = ingest.file_summary(store).collect()
    assert (row["interaction_count"], row["first_seq"], row["last_seq"], row["channel"]) == (5, 1, 9, "email")
    edges = ingest.file_edges(store)
    assert edges["engaged_with"].first()["weight"] == 5
    assert edges["targets"].count() == edges["expressed"].count() == 1


def test_a_stopped_ingest_shows_as_running_and_can_be_repeated(spark, monkeypatch):
    folder = source_folder(spark, None, {"raw_payloads": ([_line(1, "f"), _line(2, "f")], RAW_SCHEMA)})
    store = Inputs(spark, folder).store
    write = type(store).write

    def stop(self, df, table, **options):
        if table == "file_intents":
            raise OSError("stopped")
        return write(self, df, table, **options)

    with monkeypatch.context() as patched:
        patched.setattr(type(store), "write", stop)
        with pytest.raises(OSError):
            ingest.ingest_message_files(spark, folder)
    assert [r["status"] for r in ingest.file_ledger(store).collect()] == ["running"]
    assert ingest.file_summary(store).count() == 0
    assert [r["status"] for r in ingest.ingest_message_files(spark, folder).collect()] == ["success"]
    assert ingest.file_summary(store).first()["interaction_count"] == 2


def test_archived_messages_leave_the_hot_table(spark):
    rows = [arrival(1, run_id="old", received_at=ts("2026-01-01T00:00:00")),
            arrival(2, run_id="new", received_at=ts("2026-06-01T00:00:00"))]
    folder = source_folder(spark, rows)
    ingest.write_interactions(spark, folder)
    engagement.retention_split(spark, folder)
    store = Inputs(spark, folder).store
    assert [r["seq"] for r in store.read("interactions", key="run_id").collect()] == [2]
    assert [r["seq"] for r in store.read("interactions_archive").collect()] == [1]
    assert ingest.write_interactions(spark, folder).count() == 2


def test_merges_build_on_the_stored_state(spark):
    rows = [arrival(1, received_at=ts("2026-01-01T00:00:00")), arrival(2, received_at=ts("2026-05-01T00:00:00"))]
    folder = source_folder(spark, rows)
    first = engagement.merge_summary_increment(spark, folder).collect()
    assert [r["interaction_count"] for r in first] == [2]
    assert engagement.merge_summary_increment(spark, folder).collect() == first
