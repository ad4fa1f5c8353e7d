"""Runs published in all tables at once, crash recovery and compaction. All rows are made up for the tests."""

import pytest

from convorec.plans import batches, engagement, ingest, search
from convorec.plans.common import Inputs
from convorec.sources.store import TableStore
from tests.helpers import RUN_LOG_SCHEMA, VECTOR_SCHEMA, arrival, source_folder, ts

RESPONSE_SCHEMA = ("request_id bigint, user_id string, top_k int, requested_at timestamp, cache_hit boolean, "
                   "recommendations array<struct<campaign_id:string,engagement_score:bigint,graph_weight:bigint,rank:int>>, "
                   "similar_user_ids array<string>, latency_ms map<string,double>, total_ms double")
SESSION_SCHEMA = "write_id bigint, user_id string, written_at timestamp, ttl_seconds int, context string"


def _rows():
    rows = [arrival(i, user_id=f"u{i % 5}", campaign_id=f"c{i % 3}", intent=f"i{i % 2}", run_id=f"r{i % 4}",
                    message=" " if i % 9 == 0 else f"text {i}") for i in range(1, 40)]
    return rows + rows[:3] + [arrival(100, run_id="bad", campaign_id=None)]


def _folder(spark):
    at = ts("2026-01-01T00:00:00")
    log = [(1, "r0", at, at, at, 1, 1, 0, "success"), (2, "r1", at, at, None, None, None, None, "running"),
           (3, "bad", at, at, None, None, None, None, "running"), (4, "none", at, at, None, None, None, None, "running")]
    served = [(i, user, 5, at, False, [("c1", 1, 1, 1)], ["x"], None, 1.0) for i, user in enumerate(["u1", "quiet"])]
    vectors = [(i, f"u{i % 5}", f"m{i}", f"l{i}", [0.0 if i % 7 == 0 else 1.0 * i] * 64, at) for i in range(1, 40, 2)]
    return source_folder(spark, _rows(), {
        "run_log": (log, RUN_LOG_SCHEMA), "message_vectors": (vectors, VECTOR_SCHEMA), "response_log": (served, RESPONSE_SCHEMA),
        "session_writes": ([(1, "u1", at, 9999, "{}"), (2, "quiet", at, 9999, "{}")], SESSION_SCHEMA)})


def _sorted(df):
    return sorted(map(str, df.collect()))


def _state(spark, folder):
    inp = Inputs(spark, folder)
    tables = {"interactions": batches.interactions_of_runs(inp), "dead letters": batches.dead_letters_of_runs(inp),
              "vectors": batches.vectors_of_runs(inp).drop("run_id"), "summary": batches.summary_of_runs(inp), **batches.edges_of_runs(inp)}
    return {name: _sorted(rows) for name, rows in tables.items()}


def _stop_at(monkeypatch, last):
    """Let an ingest fail when it is about to write its table `last`, or to publish."""
    write, make_folder = TableStore.write, TableStore.make_folder

    def stop(method):
        def run(self, *args, **options):
            if any(isinstance(a, str) and f"/{last}" in a for a in args):
                raise OSError("stopped")
            return method(self, *args, **options)
        return run

    monkeypatch.setattr(TableStore, "write", stop(write))
    monkeypatch.setattr(TableStore, "make_folder", stop(make_folder))


def test_crashed_runs_are_finished_once_and_as_a_whole(spark, monkeypatch):
    folder = _folder(spark)
    with monkeypatch.context() as patched:
        _stop_at(patched, "runs")
        with pytest.raises(OSError):
            batches.recover_crashed_runs(spark, folder)
    assert batches.ledger_with_recoveries(spark, folder).where("status = 'running'").count() == 3
    found = {r["run_id"]: tuple(r)[2:] for r in batches.recover_crashed_runs(spark, folder).collect()}
    assert found == {"r1": (10, 9, 1, "partial"), "bad": (1, 0, 1, "partial"), "none": (0, 0, 0, "success")}
    assert batches.ledger_with_recoveries(spark, folder).where("status = 'running'").count() == 0
    stored = {r["run_id"] for r in batches.interactions_of_runs(Inputs(spark, folder)).collect()}
    assert stored == {"r1"}
    published = batches.stored_runs(Inputs(spark, folder)).published()
    assert {r["run_id"]: tuple(r)[2:] for r in batches.recover_crashed_runs(spark, folder).collect()} == found
    assert batches.stored_runs(Inputs(spark, folder)).published() == published


def test_compaction_keeps_all_rows_and_later_runs_still_replace_theirs(spark, monkeypatch):
    folder = _folder(spark)
    before = _sorted(ingest.write_interactions(spark, folder))
    with monkeypatch.context() as patched:
        _stop_at(patched, "commit=")
        with pytest.raises(OSError):
            batches.compact_tables(spark, folder)
    store = Inputs(spark, folder).store
    current = lambda: store.read("interactions", key="run_id")
    assert len(current().inputFiles()) == 4 and current().count() == len(before)
    rows = [tuple(r) for r in batches.compact_tables(spark, folder).collect()]
    assert rows == [("interactions", 35, 4, 1), ("dead_letters", 0, 0, 0), ("message_vectors", 0, 0, 0)]
    columns = ingest.interactions.INTERACTION_COLUMNS
    assert _sorted(current().select(*columns)) == before
    rerun = current().where("run_id = 'r1'").limit(2).checkpoint()
    store.write(rerun, "interactions", key="run_id")
    assert current().where("run_id = 'r1'").count() == 2 and current().where("run_id <> 'r1'").count() == 35 - 9
    assert _sorted(ingest.write_interactions(spark, folder)) == before


def test_current_rows_of_one_commit_are_found_without_listing_its_keys(spark, monkeypatch):
    folder = _folder(spark)
    before = _sorted(ingest.write_interactions(spark, folder))
    store, listed = Inputs(spark, folder).store, []
    names = TableStore._fs_list
    monkeypatch.setattr(TableStore, "_fs_list", lambda self, path: listed.append(path) or names(self, path))
    assert _sorted(store.read("interactions", key="run_id").select(*ingest.interactions.INTERACTION_COLUMNS)) == before
    assert listed and not any("commit=" in path for path in listed)
