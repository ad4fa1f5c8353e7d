"""Reading JSON arrays from files. All records are made up for the tests."""

import json
import random

import pytest

from convorec.plans.ingest import load_json_files
from convorec.sources.json_arrays import read_json_arrays

FIELDS = ["user_id", "message", "campaign_id", "intent", "channel", "timestamp", "message_id", "lineage_id"]


def _records(n=60, seed=3):
    rng = random.Random(seed)
    bits = ["}", "{", '"', "\\", "[", "]", ",", ":", "},{", '\\"}', "é", "日本", "\u00a0", "\n", "\t", " ", "x", "😀", '{"a":"}"}']
    return [{f: "".join(rng.choices(bits, k=rng.randint(0, 9))) for f in rng.sample(FIELDS, rng.randint(0, 8))} for _ in range(n)]


def _file(folder, text):
    path = folder / "records.json"
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


STYLES = {
    "one line": lambda r: json.dumps(r, ensure_ascii=False),
    "escaped": lambda r: json.dumps(r, ensure_ascii=True, separators=(",", ":")),
    "indented": lambda r: "\n " + json.dumps(r, indent=3, ensure_ascii=False).replace("\n", "\r\n") + "\n\n",
    "spaced": lambda r: json.dumps(r, separators=(" ,\t", "\n:\n")),
}


@pytest.mark.parametrize("style", STYLES)
@pytest.mark.parametrize("block_bytes", [None, 64])
def test_values_are_read_as_written(spark, tmp_path, style, block_bytes):
    records = _records()
    path = _file(tmp_path, STYLES[style](records))
    settings = {"spark.sql.files.maxPartitionBytes": block_bytes, "spark.sql.files.openCostInBytes": 1} if block_bytes else {}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = load_json_files(spark, path).orderBy("position").collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [r["position"] for r in rows] == list(range(1, len(records) + 1))
    assert [{f: r[f] for f in FIELDS if r[f] is not None} for r in rows] == records


def test_nested_values_stay_part_of_their_element(spark, tmp_path):
    records = [{"a": {"b": {"c": "}"}}, "d": [{"e": 1}, {}]}, {}, {"f": None}]
    rows = read_json_arrays(spark, _file(tmp_path, json.dumps(records))).orderBy("position").collect()
    assert [json.loads(r["element"]) for r in rows] == records


def test_an_empty_array_has_no_records(spark, tmp_path):
    assert load_json_files(spark, _file(tmp_path, " [\n ] ")).count() == 0


@pytest.mark.parametrize("text", ['[{"a": "b"}', '[{"a": "b"}, {"a": ', '{"a": "b"}', '[1, {"a": "b"}]', '[{"a": "b"} {"a": "b"}]', '[{"a": "b"}] x'])
def test_other_texts_are_errors(spark, tmp_path, text):
    with pytest.raises(Exception, match="JSON array|array of objects|unexpected text"):
        load_json_files(spark, _file(tmp_path, text)).collect()


def test_a_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_json_files(spark, str(tmp_path / "missing.json")).collect()
