"""Exact search for high inner products against whole-number arithmetic, on made-up vectors."""

import math

import numpy as np
import pytest

from convorec.llm import exact_top_k
from convorec.llm.exact_top_k import highest_products

SCHEMA = "vec_id bigint, embedding array<double>, rank string, score string, block string"


def _rows():
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(-40, 260)]
    rows += [(i, rows[5][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (401, [math.nan] * 8), (402, [math.inf] * 8), (403, [1.0, None]), (None, [1.0] * 8),
             (404, []), (405, [0.0] * 8), (500, [2.0**20] * 8), (501, [-(2.0**20)] * 8), (600, [1.5, -0.0001])]
    return [(*r, "a", "b", "c") for r in rows]


def _expected(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_matches_whole_number_arithmetic(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, size in [("QUERY_BLOCK", 3), ("VECTOR_BLOCK", 9), ("FAN_IN", 3)]:
            monkeypatch.setattr(exact_top_k, name, size)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = highest_products(table.where("vec_id % 100 = 0"), table)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 10)


def test_repeated_rows_count_once_and_short_tables_give_short_lists(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0]), (1, [0.25, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in highest_products(table.where("vec_id = 0"), table).collect()] == [(0, 1, 1, 256 * 1024)]
    assert highest_products(table.where("vec_id = 7"), table).count() == 0
    assert highest_products(table, table.where("vec_id = 7")).count() == 0


def test_scores_beyond_a_long_are_given_as_its_end(spark):
    table = spark.createDataFrame([(0, [1e30]), (1, [1e30]), (2, [-1e30]), (3, [0.0])], "vec_id bigint, embedding array<double>")
    found = [tuple(r)[1:] for r in highest_products(table.where("vec_id = 0"), table).orderBy("rank").collect()]
    assert found == [(1, 1, 2**63 - 1), (2, 3, 0), (3, 2, -(2**63))]
