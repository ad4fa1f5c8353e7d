"""Landing-file parsing and validation agree with Python's json module and plain-Python rules."""

import json
import os

import pytest

from convorec.functions.text import OUTER_WHITESPACE
from convorec.plans import ingest
from convorec.sources.tables import raw_payloads
from tests.conftest import data_dir

FIELDS = ("user_id", "message", "campaign_id", "intent", "channel", "timestamp", "message_id", "lineage_id")


def python_errors(obj) -> str | None:
    if not isinstance(obj, dict):
        return "payload: Input should be a valid dictionary"
    errs = []
    for f in FIELDS:
        present = f in obj
        v = obj.get(f)
        if present and not isinstance(v, str):
            errs.append(f"{f}: Input should be a valid string")
            continue
        if f not in ("user_id", "message", "campaign_id", "intent"):
            continue
        if not present:
            errs.append(f"{f}: Field required")
        elif len(v) == 0:
            errs.append(f"{f}: String should have at least 1 character")
        elif f in ("user_id", "campaign_id") and len(v) > 64:
            errs.append(f"{f}: String should have at most 64 characters")
        elif f == "intent" and len(v) > 128:
            errs.append(f"{f}: String should have at most 128 characters")
        elif f in ("user_id", "campaign_id") and " " in v:
            errs.append(f"{f}: Value error, IDs must not contain spaces")
        elif f == "message" and len(v.strip(OUTER_WHITESPACE)) == 0:
            errs.append("message: Value error, message must not be blank or whitespace only")
    return "; ".join(errs) or None


def python_parse(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_and_ledger_match_python(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(folder)
    lines = raw_payloads(spark, folder).collect()
    parsed = {r["payload_id"]: r for r in ingest.parse_message_payloads(spark, folder).collect()}
    per_file = {}
    for line in lines:
        obj = python_parse(line["payload"])
        got = parsed[line["payload_id"]]
        is_obj = isinstance(obj, dict)
        assert got["parse_ok"] == is_obj, line["payload"][:200]
        if is_obj:
            for f in FIELDS:
                want = obj.get(f) if isinstance(obj.get(f), str) else None
                assert got[f] == want, (f, line["payload"][:200])
            assert list(got["type_errors"]) == [f for f in FIELDS if f in obj and not isinstance(obj[f], str)]
        n_in, n_ok = per_file.get(line["file_name"], (0, 0))
        per_file[line["file_name"]] = (n_in + 1, n_ok + (python_errors(obj) is None))
    ledger = {r["run_id"]: r for r in ingest.ingest_message_files(spark, folder).collect()}
    assert set(ledger) == set(per_file)
    for f, (n_in, n_ok) in per_file.items():
        r = ledger[f]
        assert (r["records_in"], r["records_ok"], r["records_dlq"]) == (n_in, n_ok, n_in - n_ok), f
        assert r["status"] == ("success" if n_in == n_ok else "partial")
