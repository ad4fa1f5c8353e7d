"""Hand-made cases for the record, summary, ranking and ledger rules.

All messages, ids and payloads below are made up for the tests.
"""

import json
import os

from pyspark.sql import functions as F

from convorec.operators import runs, validate
from convorec.plans import engagement, ingest, reports, search
from tests.helpers import RAW_SCHEMA, RUN_LOG_SCHEMA, arrival, source_folder, ts


def _errors(spark, rows):
    folder = source_folder(spark, rows)
    return {r["seq"]: r["error"] for r in ingest.validate_messages(spark, folder).collect()}


def test_field_rules_and_order(spark):
    long_id = "x" * 32 + " " + "y" * 32
    rows = [
        arrival(1, intent=None),
        arrival(2, message=""),
        arrival(3, message="\t\n"),
        arrival(4, user_id="a b"),
        arrival(5, campaign_id=long_id),
        arrival(6, intent="i" * 129),
        arrival(7, user_id="a b", message=""),
        arrival(8, user_id="u" * 64, campaign_id="c\td", intent=" ", channel=""),
        arrival(9, timestamp="soon"),
        arrival(10, channel=None),
        arrival(11, message="  padded 　"),
        arrival(12, user_id=None, message=None, campaign_id=None, intent=None),
    ]
    e = _errors(spark, rows)
    assert e[1] == "intent: Field required"
    assert e[2] == "message: String should have at least 1 character"
    assert e[3] == "message: Value error, message must not be blank or whitespace only"
    assert e[4] == "user_id: Value error, IDs must not contain spaces"
    assert e[5] == "campaign_id: String should have at most 64 characters"
    assert e[6] == "intent: String should have at most 128 characters"
    assert e[7] == ("user_id: Value error, IDs must not contain spaces; "
                    "message: String should have at least 1 character")
    assert e[8] is None and e[9] is None and e[10] is None and e[11] is None
    assert e[12] == ("user_id: Field required; message: Field required; campaign_id: Field required; "
                     "intent: Field required")


def test_cleaning_defaults_and_event_time(spark):
    rows = [arrival(9, timestamp="soon"), arrival(10, channel=None, timestamp=None),
            arrival(11, message="  padded 　", timestamp="2026-01-05 10:00:00+02:00"),
            arrival(12, timestamp="2026-02-30T10:00:00")]
    got = {r["seq"]: r for r in ingest.write_interactions(spark, source_folder(spark, rows)).collect()}
    assert got[9]["event_time"] is None
    assert got[10]["channel"] == "web"
    assert got[10]["timestamp"] == "2026-01-01T00:00:10.000000+00:00"
    assert got[11]["message"] == "padded"
    assert got[11]["event_time"].replace(tzinfo=None) == ts("2026-01-05T08:00:00").replace(tzinfo=None)
    assert got[12]["event_time"] is None
    assert len({r["message_id"] for r in got.values()}) == 4


def test_rerun_of_a_run_changes_nothing(spark):
    folder = source_folder(spark, [arrival(i, run_id=f"r{i % 2}") for i in range(1, 7)])
    first = sorted(ingest.write_interactions(spark, folder).collect())
    second = sorted(ingest.write_interactions(spark, folder).collect())
    assert first == second and len(first) == 6
    dl1 = ingest.dead_letter_rejects(spark, folder).count()
    dl2 = ingest.dead_letter_rejects(spark, folder).count()
    assert dl1 == dl2 == 0


def test_dead_letter_payload_keeps_original_fields(spark):
    rows = [arrival(1, user_id="a b", message="  raw  ", channel=None)]
    got = ingest.dead_letter_rejects(spark, source_folder(spark, rows)).collect()
    assert len(got) == 1
    payload = json.loads(got[0]["payload"])
    assert payload["user_id"] == "a b" and payload["message"] == "  raw  " and "channel" not in payload


def test_copies_count_once_and_redeliveries_again(spark):
    rows = [arrival(1), arrival(1), arrival(2)]
    s = engagement.interaction_summary(spark, source_folder(spark, rows)).collect()
    assert [(r["interaction_count"], r["first_seq"], r["last_seq"]) for r in s] == [(2, 1, 2)]


def test_summary_last_arrived_and_first_channel(spark):
    rows = [arrival(1, channel="web", timestamp="2026-01-05T00:00:00Z"),
            arrival(2, channel="email", timestamp="2026-01-01T00:00:00Z")]
    folder = source_folder(spark, rows)
    (s,) = engagement.interaction_summary(spark, folder).collect()
    assert (s["interaction_count"], s["channel"], s["last_seen"]) == (2, "web", "2026-01-01T00:00:00Z")
    (a,) = engagement.late_arrival_audit(spark, folder).collect()
    assert a["lag_seconds"] == 4 * 86400


def test_popular_campaign_without_neighbour_edge_is_not_candidate(spark):
    neighbours = spark.createDataFrame([("q", "n1")], "user_id string, neighbor_id string")
    edges = spark.createDataFrame([("n1", "A", 1), ("other", "POPULAR", 100)],
                                  "user_id string, campaign_id string, weight bigint")
    from convorec.operators.graph import neighbor_campaigns

    rows = neighbor_campaigns(neighbours, edges).collect()
    assert [(r["campaign_id"], r["graph_weight"]) for r in rows] == [("A", 1)]


def test_vector_flags_and_units(spark):
    vecs = [
        (1, "u1", "m1", "l1", [3.0, 4.0] + [0.0] * 62, ts("2026-01-01T00:00:00")),
        (2, "u1", "m2", "l2", None, ts("2026-01-01T00:00:00")),
        (3, "u1", "m3", "l3", [1.0] * 63, ts("2026-01-01T00:00:00")),
        (4, "u1", "m4", "l4", [float("nan")] + [1.0] * 63, ts("2026-01-01T00:00:00")),
        (5, "u1", "m5", "l5", [0.0] * 64, ts("2026-01-01T00:00:00")),
        (6, "u1", "m6", "l6", [2e-6] + [0.0] * 63, ts("2026-01-01T00:00:00")),
    ]
    from tests.helpers import VECTOR_SCHEMA

    folder = source_folder(spark, [arrival(i) for i in range(1, 7)], {"message_vectors": (vecs, VECTOR_SCHEMA)})
    flags = {r["seq"]: r["reason"] for r in search.flag_empty_embeddings(spark, folder).collect()}
    assert flags == {1: None, 2: "null", 3: "length", 4: "non_finite", 5: "empty", 6: None}
    units = {r["seq"]: r for r in search.normalize_vectors(spark, folder).collect()}
    assert abs(units[1]["norm"] - 5.0) < 1e-12 and abs(units[1]["unit"][0] - 0.6) < 1e-7
    assert units[2]["unit"] is None and units[5]["unit"] == [0.0] * 64
    assert all(x != x for x in units[4]["unit"]) and len(units[3]["unit"]) == 63
    stored = {r["seq"] for r in search.write_message_vectors(spark, folder).collect()}
    assert stored == {1, 6}


def test_run_status_rules(spark):
    rows = [arrival(1, run_id="good"), arrival(2, run_id="bad", user_id="a b"), arrival(3, run_id="bad", message="")]
    got = {r["run_id"]: r for r in ingest.validation_counts_by_run(spark, source_folder(spark, rows)).collect()}
    assert (got["good"]["status"], got["good"]["records_dlq"]) == ("success", 0)
    assert (got["bad"]["status"], got["bad"]["records_ok"]) == ("partial", 0)


def test_ledger_choice_and_health_flags(spark):
    t0 = ts("2026-01-01T00:00:00")
    import datetime as dt

    log = []
    eid = 0
    for i in range(6):
        start = t0 + dt.timedelta(hours=i)
        ok = 100 if i < 5 else 40
        eid += 1
        log.append((eid, f"run{i}", start, start, None, None, None, None, "running"))
        eid += 1
        log.append((eid, f"run{i}", start, start, start + dt.timedelta(minutes=1), ok, ok, 0, "success"))
    log.append((99, "crashed", t0, t0 + dt.timedelta(hours=9), None, None, None, None, "running"))
    folder = source_folder(spark, None, {"run_log": (log, RUN_LOG_SCHEMA)})
    ledger = {r["run_id"]: r for r in reports.run_ledger(spark, folder).collect()}
    assert ledger["crashed"]["status"] == "running" and ledger["run0"]["records_ok"] == 100
    health = {r["run_id"]: r for r in reports.run_health(spark, folder).collect()}
    assert health["run5"]["throughput_drop"] and not health["run4"]["throughput_drop"]
    assert health["run0"]["prev_ok_mean"] is None
    kpi = reports.run_kpis(spark, folder).collect()[0]
    assert (kpi["total_runs"], kpi["total_ok"]) == (7, 540)


def test_empty_ledger_kpis(spark):
    empty = spark.createDataFrame([], RUN_LOG_SCHEMA)
    row = runs.run_kpis(runs.run_ledger(empty)).collect()[0]
    assert (row["total_runs"], row["total_ok"], row["total_dlq"]) == (0, 0, 0)


def test_payload_parsing(spark):
    lines = [
        '{"user_id": "u1", "message": "hi", "campaign_id": "c", "intent": "i"}',
        '{"user_id": 7, "message": "hi", "campaign_id": "c", "intent": "i", "channel": null}',
        '{"user_id": "u1", "user_id": "u2", "message": "caf\\u00e9", "campaign_id": "c", "intent": "i", "x": {"y": 1}}',
        "5", "", '{"user_id": "u1"', "[1, 2]",
        '{"user_id": "u1", "message": "hi", "campaign_id": "c", "intent": "i"} trailing',
        '{"user_id": "u1"}{"user_id": "u2"}',
    ]
    raw = [(i + 1, "f1", i + 1, ts("2026-01-01T00:00:00"), p) for i, p in enumerate(lines)]
    folder = source_folder(spark, None, {"raw_payloads": (raw, RAW_SCHEMA)})
    got = {r["payload_id"]: r for r in ingest.parse_message_payloads(spark, folder).collect()}
    assert got[1]["parse_ok"] and got[1]["type_errors"] == []
    assert got[2]["user_id"] is None and got[2]["type_errors"] == ["user_id", "channel"]
    assert got[3]["user_id"] == "u2" and got[3]["message"] == "café"
    assert [got[i]["parse_ok"] for i in (4, 5, 6, 7, 8, 9)] == [False] * 6
    ledger = ingest.ingest_message_files(spark, folder).collect()
    assert [(r["records_in"], r["records_ok"], r["status"]) for r in ledger] == [(9, 2, "partial")]
    assert ingest.ingest_message_files(spark, folder).collect() == ledger
    from convorec.plans.common import Inputs

    dead = Inputs(spark, folder).store.read("file_dead_letters", key="run_id", key_in_data=True).collect()
    errs = {r["seq"]: r["error"] for r in dead}
    assert errs[2] == "user_id: Input should be a valid string; channel: Input should be a valid string"
    assert len(errs) == 7


def test_payload_type_error_replaces_other_checks(spark):
    parsed = spark.createDataFrame(
        [(True, None, "hi", "c", "i", None, None, None, None, ["user_id"])],
        "parse_ok boolean, user_id string, message string, campaign_id string, intent string, channel string, "
        "timestamp string, message_id string, lineage_id string, type_errors array<string>",
    )
    from convorec.operators.payloads import validate_payloads

    (r,) = validate_payloads(parsed).collect()
    assert r["error"] == "user_id: Input should be a valid string"


def test_merge_of_covered_delta_changes_nothing(spark):
    from convorec.operators import engagement as eng
    from convorec.operators.increments import merge_pair_states, uncovered
    from convorec.operators.interactions import clean_interactions

    folder = source_folder(spark, [arrival(i) for i in range(1, 5)])
    inter = clean_interactions(validate.accepted_arrivals(spark.read.parquet(folder + "/inbound_messages.parquet")))
    state = eng.pair_stats(inter)
    again = merge_pair_states(state, eng.pair_stats(uncovered(inter, state)))
    cols = ["user_id", "campaign_id", "interaction_count", "first_seq", "last_seq", "last_seen_text", "channel"]
    assert sorted(again.select(*cols).collect()) == sorted(state.select(*cols).collect())


def test_stage_latency_rounds_like_python(spark):
    rows = [(1, "u", 5, ts("2026-01-01T00:00:00"), False, [], [],
             {"embed_ms": 0.25, "milvus_ms": 0.75, "neo4j_ms": 0.15, "sqlite_ms": 2.675, "total_ms": 3.8}, 3.8)]
    schema = ("request_id bigint, user_id string, top_k int, requested_at timestamp, cache_hit boolean, "
              "recommendations array<struct<campaign_id:string,engagement_score:bigint,graph_weight:bigint,rank:int>>, "
              "similar_user_ids array<string>, latency_ms map<string,double>, total_ms double")
    folder = source_folder(spark, None, {"response_log": (rows, schema)})
    got = {r["stage"]: r["ms"] for r in reports.stage_latency(spark, folder).collect()}
    assert got == {"embed_ms": round(0.25, 1), "milvus_ms": round(0.75, 1), "neo4j_ms": round(0.15, 1),
                   "sqlite_ms": round(2.675, 1)}
    report = reports.recommendation_report(spark, folder).collect()
    assert [(r["position"], r["rank_label"], r["neighbours"]) for r in report] == [(1, None, "none")]


def test_written_tables_and_vector_length_guard(spark):
    import pytest

    from convorec.operators.vectors import require_dimension
    from convorec.plans import recommend
    from convorec.plans.common import Inputs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inp = Inputs(spark, folder)
    recs = recommend.recommend_campaigns(spark, folder)
    assert sorted(recs.collect()) == sorted(inp.store.read("recommendations").collect())
    summary = engagement.interaction_summary(spark, folder)
    assert summary.count() == inp.store.read("interaction_summary").count()
    bad = spark.createDataFrame([(1, [0.5] * 63)], "seq bigint, embedding array<float>")
    with pytest.raises(Exception):
        require_dimension(bad).collect()


def test_committed_files_are_not_ingested_again(spark):
    from convorec.plans.common import Inputs

    lines = ['{"user_id": "u1", "message": "hi", "campaign_id": "c", "intent": "i"}', "5"]
    raw = [(i + 1, "f1", i + 1, ts("2026-01-01T00:00:00"), p) for i, p in enumerate(lines)]
    folder = source_folder(spark, None, {"raw_payloads": (raw, RAW_SCHEMA)})
    first = ingest.ingest_message_files(spark, folder).collect()
    store = Inputs(spark, folder).store
    commits = {t: store.commits(t) for t in ("file_ledger", "file_interactions", "file_dead_letters")}
    assert ingest.ingest_message_files(spark, folder).collect() == first
    assert {t: store.commits(t) for t in commits} == commits


def test_recency_as_of_is_the_latest_arrival_even_if_rejected(spark):
    rows = [arrival(1, received_at=ts("2026-01-01T00:00:00")),
            arrival(2, user_id="a b", received_at=ts("2026-01-08T00:00:00"))]
    (r,) = engagement.recency_decay_scores(spark, source_folder(spark, rows)).collect()
    assert r["interactions"] == 1 and abs(r["decayed_engagement"] - 0.5) < 1e-12


def test_event_time_and_utc_text_in_another_session_zone(spark):
    from convorec.functions.text import parse_event_time, utc_date, utc_text

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2025-07-01T00:36:52",), ("2025-07-01T02:36:52+02:00",), ("2025-07-01 00:36:52Z",)],
                                   "t string")
        got = df.select(utc_text(parse_event_time(F.col("t"))).alias("u"),
                        utc_date(parse_event_time(F.col("t"))).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["u"] for r in got} == {"2025-07-01T00:36:52.000000+00:00"}
    assert {str(r["d"]) for r in got} == {"2025-07-01"}
