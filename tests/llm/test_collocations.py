"""Collocations against plain counting of all phrases. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from convorec.llm.collocations import NEVER, _added_up, _count_shard, collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(rows, threshold, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for size in range(1, 5):
                f[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= threshold}
        covered = {p[i : i + size] for p, a in phrases.items() for size in range(2, len(p))
                   for i in range(len(p) - size + 1) if 100 * a >= 80 * phrases[p[i : i + size]]}
        scored = []
        for p, a in phrases.items():
            score, cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def _rows():
    rng = random.Random(2)
    vocabulary = ["the", "cat", "sat", "New", "york", "city", "is", "Café", "日本", "a\x1cb", "on", "mat"]
    fixed = ["New York City", "as soon as possible", "cat\tsat on", "the, cat"]
    texts = [" ".join(rng.choice(vocabulary + fixed) + rng.choice(["", "", "", ".", "\n"]) for _ in range(rng.randint(1, 60)))
             for _ in range(300)]
    texts += ["word " * 500, "word " * 500, "", None, " .,;", "x"]
    return [(rng.choice(["en", "en", "fr", None, "und"]), t) for t in texts]


@pytest.mark.parametrize("threshold, top, shards", [(30, 2000, 3), (5, 7, 4)])
def test_collocations_match_plain_counting(spark, threshold, top, shards):
    rows = _rows()
    # The other columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, text string, key bigint, shard string").repartition(5)
    found = collocations(docs, threshold=threshold, top=top, shards=shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _expected(rows, threshold, top)
    assert len(expected) > 10
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_a_table_without_texts_has_no_collocations(spark):
    assert collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_counts_travel_in_a_row_for_each_range_of_keys(spark):
    texts = spark.range(0, 4000, 1, 4).selectExpr("1L AS tongue", "concat('word', id, ' word', id % 7, ' often') AS text")
    nothing_reached = spark.sparkContext.broadcast(np.full(1 << 23, NEVER, dtype=np.uint8))
    counts = _added_up(_count_shard(texts, nothing_reached, 0, 3, 4, ranges=5), 30).collect()
    words = [r for r in counts if r["words"] == 1]
    assert len(words) == 5
    assert sum(len(r["keys"]) for r in words) == 8 * (4000 + 1)
    assert sorted(n for r in words for _, n in r["often"]) == [572] * 4 + [573] * 3 + [4000]
