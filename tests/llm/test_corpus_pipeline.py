"""Filtering stages on documents with repeated and missing ids. All texts are made up for these tests."""

import random

import corpus_pipeline
from tests.helpers import source_folder

SCHEMA = "doc_id bigint, text string, lang string"


def _text(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def _kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=str)


def test_one_of_each_group_of_copies_stays(spark):
    same, other, unnamed, lone = map(_text, range(4))
    rows = [(5, same, "en"), (5, same, "en"), (7, same, "en"), (7, other, "en"), (None, same, "en"),
            (None, unnamed, "en"), (None, unnamed, "en"), (None, lone, "en"), (8, None, "en"), (8, None, "en")]
    want = [(5, same), (7, other), (None, unnamed), (None, lone), (8, None), (8, None)]
    assert _kept(corpus_pipeline.keep_one_of_copies, spark, rows) == sorted(want, key=str)


def test_only_contaminated_rows_go(spark):
    item, clean = _text(10), _text(11)
    folder = source_folder(spark, None, {"benchmark": ([(1, item)], "item_id bigint, text string")})
    rows = [(1, item, "en"), (1, clean, "en"), (None, item, "en"), (None, clean, "en")]
    assert _kept(corpus_pipeline.drop_contaminated, spark, rows, folder) == sorted([(1, clean), (None, clean)], key=str)


def test_only_rows_without_a_language_go(spark):
    rows = [(1, _text(20), "en"), (1, "", None), (None, "123 456", None), (None, _text(21), "en")]
    assert _kept(corpus_pipeline.keep_identified, spark, rows) == sorted([(1, _text(20)), (None, _text(21))], key=str)


# The password is made up for this test.
SECRET = "password = hunter2hunter2"


def test_secrets_are_hidden_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame(
        [(1, f"{_text(30)} {SECRET} end", "a", 7, 8, "x"), (2, _text(31), None, 7, 8, "y"), (2, None, "b", None, None, None)],
        "doc_id bigint, text string, source string, row_hash int, spans int, secrets string")
    result = corpus_pipeline.hide_secrets(spark, docs, "")
    assert result.columns == docs.columns
    rows = sorted((tuple(r) for r in result.collect()), key=str)
    want = [(1, f"{_text(30)} [secret] end", "a", 7, 8, "x"), (2, _text(31), None, 7, 8, "y"), (2, None, "b", None, None, None)]
    assert rows == sorted(want, key=str)


def test_all_stages_on_documents_with_a_column_named_like_a_key(spark):
    item, same = _text(40), _text(41)
    texts = [same, same, item, "123", None, f"{_text(42)} {SECRET}", *map(_text, range(43, 50))]
    docs = [(i, t, "en" if t else None, f"s{i % 3}", len(t or ""), "mine") for i, t in enumerate(texts)]
    folder = source_folder(spark, None, {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars int, row_key string"),
        "benchmark": ([(1, item)], "item_id bigint, text string")})
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} == {0, *range(5, 13)}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 4096
    # Every document is packed whole.
    whole = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert sum(whole.values()) == sum(p["length"] for p in pieces)
