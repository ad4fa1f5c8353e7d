"""Dead letters whose only fault is the type of a value are ingested after all."""

import json
import os

import pytest

from convorec.operators.validate import RECORD_FIELDS
from convorec.plans import ingest
from convorec.sources.store import TableStore
from convorec.sources.tables import raw_payloads
from tests.conftest import data_dir
from tests.helpers import RAW_SCHEMA, source_folder, ts
from tests.test_payloads_python import python_errors, python_parse


def _repaired(payload: str):
    """The record with numbers as written and without nulls, or None where the line is not one object."""
    if not isinstance(python_parse(payload), dict):
        return None
    record = json.loads(payload, parse_int=str, parse_float=str)
    return {k: v for k, v in record.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_python(spark, folder):
    path = os.path.join(data_dir(), folder)
    got = {r["payload_id"]: r for r in ingest.replay_dead_letters(spark, path).collect()}
    rejected = {r["payload_id"]: r for r in raw_payloads(spark, path).collect() if python_errors(python_parse(r["payload"])) is not None}
    assert set(got) == set(rejected)
    assert len(got) == sum(r["records_dlq"] for r in ingest.file_ledger(TableStore.for_source(spark, path)).collect())
    for key, line in rejected.items():
        record = _repaired(line["payload"])
        passes = record is not None and python_errors(record) is None
        assert got[key]["replayed"] == passes, line["payload"][:200]
        assert (got[key]["user_id"], got[key]["campaign_id"]) == ((record["user_id"], record["campaign_id"]) if passes else (None, None))
        assert bool(got[key]["error_fields"]) == (record is not None and not passes)


def test_replayed_lines_move_to_the_other_tables_once(spark):
    # Made-up records.
    good = {"user_id": "u1", "message": "hello", "campaign_id": "c1", "intent": "ask"}
    lines = [
        ("a", json.dumps(good)),
        ("a", '{"user_id": 1.50, "message": "say \\"x\\": 7 \\\\", "campaign_id": -2e5, "intent": "ask", "channel": null, "extra": [1, {"a": 2}]}'),
        ("b", json.dumps(good | {"message_id": 12345678901234567890123})),
        ("c", json.dumps(good | {"intent": None, "timestamp": True})),
        ("c", '{"user_id": 01}'),
        ("c", "5"),
    ]
    rows = [(i, name, i, ts("2026-01-01T00:00:00"), text) for i, (name, text) in enumerate(lines)]
    folder = source_folder(spark, tables={"raw_payloads": (rows, RAW_SCHEMA)})
    ingest.ingest_message_files(spark, folder)
    store = TableStore.for_source(spark, folder)
    assert {r["seq"] for r in ingest.file_dead_letters(store).collect()} == {1, 2, 3, 4, 5}

    result = sorted(tuple(r) for r in ingest.replay_dead_letters(spark, folder).collect())
    assert result == [(1, "a", True, "1.50", "-2e5", []), (2, "b", True, "u1", "c1", []),
                      (3, "c", False, None, None, ["intent", "timestamp"]), (4, "c", False, None, None, []), (5, "c", False, None, None, [])]
    assert {(r["seq"], r["payload"]) for r in ingest.file_dead_letters(store).collect()} == {(i, lines[i][1]) for i in (3, 4, 5)}
    stored = {r["seq"]: r for r in store.read("file_interactions", key="run_id", key_in_data=True).collect()}
    assert set(stored) == {0, 1, 2} and stored[1]["message"] == 'say "x": 7 \\' and stored[2]["message_id"] == "12345678901234567890123"
    assert sum(r["interaction_count"] for r in ingest.file_summary(store).collect()) == 3
    commits = store.commits("file_interactions")
    assert sorted(tuple(r) for r in ingest.replay_dead_letters(spark, folder).collect()) == result
    assert store.commits("file_interactions") == commits
    assert set(RECORD_FIELDS) >= {f for r in result for f in r[-1]}
