"""Strict JSON checks and retried stream batches, on rows made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from convorec.functions.json import is_valid_json
from convorec.functions.text import parse_event_time, utc_text
from convorec.operators.payloads import parse_payloads
from convorec.sources.store import TableStore
from convorec.streaming import jobs
from tests.helpers import RAW_SCHEMA, arrival, source_folder, ts

LINES = ['{"user_id":"u1"}', "{'user_id':'u1'}", '{"user_id":"u1","x":NaN}', '{"x":+INF}', '{"x":-Infinity}', '{"user_id":"u1"}][', '{"user_id":"u1"} x', '{"user_id":"u1"},{}',
         '{"user_id":"u1"}},{"a":{}', '{"user_id":"u1","user_id":"u2"}', ' {"user_id":"u1"} ', '{"user_id":', "", "5", "[1]"]


def _single(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=refuse)
    except ValueError:
        return None


def test_only_one_whole_json_object_parses(spark):
    raw = spark.createDataFrame([(i, "f", i, ts("2026-01-01T00:00:00"), t) for i, t in enumerate(LINES)], RAW_SCHEMA)
    got = {r["payload_id"]: r["parse_ok"] for r in parse_payloads(raw).collect()}
    assert got == {i: isinstance(_single(t), dict) for i, t in enumerate(LINES)}


def test_valid_json_allows_nothing_behind_the_value(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "i int, t string")
    got = {r["i"]: r["ok"] for r in rows.select("i", is_valid_json(F.col("t")).alias("ok")).collect()}
    assert got == {i: _single(t) is not None for i, t in enumerate(LINES)}


@pytest.mark.parametrize("job, table", [("stream_dedup", "stream_dedup_kept"), ("stream_sessions", "stream_sessions")])
def test_a_batch_retried_after_its_write_changes_nothing(spark, monkeypatch, job, table):
    folder = source_folder(spark, [arrival(i, user_id=f"u{i % 3}", message_id=f"m{i % 7}") for i in range(20)])
    other = source_folder(spark, [arrival(i, user_id=f"u{i % 3}", message_id=f"m{i % 7}") for i in range(20)])
    expected = sorted(map(str, getattr(jobs, job)(spark, other).collect()))
    write, failed = TableStore.write, []

    def write_then_stop(self, df, name, *args, **kwargs):
        out = write(self, df, name, *args, **kwargs)
        if name in (table, "stream_dedup_state") and not failed:
            failed.append(name)
            raise RuntimeError("stopped after the write")
        return out

    monkeypatch.setattr(TableStore, "write", write_then_stop)
    with pytest.raises(Exception, match="stopped after the write"):
        getattr(jobs, job)(spark, folder)
    assert sorted(map(str, getattr(jobs, job)(spark, folder).collect())) == expected


def test_an_empty_snapshot_replaces_the_rows_before_it(spark):
    store = TableStore.for_source(spark, source_folder(spark, [arrival(1)]))
    rows = spark.createDataFrame([(1,), (2,)], "a int")
    store.write(rows, "snapshot")
    store.write(rows.where("a > 5"), "snapshot")
    assert store.read("snapshot").collect() == []


def test_event_times_have_exactly_the_stated_form(spark):
    texts = {"2025-07-01T00:00:00Z": "2025-07-01T00:00:00", "2025-07-01T00:00:00Z\n": None, "2025-07-01T00:00:00\n": None,
             "2025-07-01 20:00:00+19:00": "2025-07-01T01:00:00", "2025-07-01T00:00:00.5-00:30": "2025-07-01T00:30:00.500000",
             "2025-02-29T00:00:00Z": None, "2025-07-01T00:00:00+1900": None, " 2025-07-01T00:00:00Z": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["e"] for r in rows.select("t", utc_text(parse_event_time(F.col("t"))).alias("e")).collect()}
    assert {t: e and e[:26].removesuffix(".000000") for t, e in got.items()} == texts
