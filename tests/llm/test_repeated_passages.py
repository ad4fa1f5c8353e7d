"""Passages that the language model knows from elsewhere, compared with plain counting."""

import collections
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from convorec.llm import mixing_model
from convorec.llm.textblocks import blocks

WORDS = [f"w{i}" for i in range(300)]


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    texts = [_text(rng, rng.randint(0, 200)) for _ in range(150)]
    shared = _text(rng, 80)
    texts += [f"{_text(rng, 5)} {shared} {_text(rng, 5)}" for _ in range(20)] + texts[:30] + ["a b " * 300, None, ""]
    return texts


def _passages(texts):
    for text in texts:
        for block in blocks(pa.array([text], pa.string())):
            hashes, _, bounds = mixing_model.tokens(block)
            starts, context, filled, known = mixing_model.passages(hashes, bounds)
            assert starts[0] == 0 and not known[0] and known[1:].all()
            yield from zip(context[known].tolist(), filled[known].tolist(), strict=True)


def test_passages_do_not_depend_on_the_block(texts):
    one_by_one = list(_passages(texts))
    [block] = blocks(pa.array(texts, pa.string()))
    hashes, _, bounds = mixing_model.tokens(block)
    _, context, filled, known = mixing_model.passages(hashes, bounds)
    assert one_by_one == list(zip(context[known].tolist(), filled[known].tolist(), strict=True))


def test_a_case_is_left_out_of_what_predicts_it(spark, texts):
    """Counting again without each case gives the same predictions as the corpus-wide counts."""
    seen = collections.defaultdict(collections.Counter)
    for context, filled in _passages(texts):
        seen[context][filled] += 1
    want = collections.Counter()
    for counts in seen.values():
        for filled, n in counts.items():
            rest = counts - collections.Counter([filled])
            top = max(rest.items(), key=lambda x: x[1], default=(None, 0))
            if 2 * top[1] > sum(rest.values()):
                want[top[0] == filled] += n
    contexts = mixing_model.passage_contexts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    got = collections.Counter()
    for same, n in ((True, F.col("hits")), (False, F.col("n") - F.col("hits"))):
        p = contexts.select(mixing_model._prediction(F.lit(same), F.lit(1)).alias("p"), n.alias("cases")).where("p is not null")
        for row in p.groupBy("p.true").agg(F.sum("cases").alias("cases")).collect():
            got[row["true"]] += row["cases"]
    assert +got == want and want[True] > 100


def test_copies_score_apart_whether_learned_or_not(spark, texts):
    rng = random.Random(12)
    fresh, twice = [_text(rng, 100) for _ in range(40)], [_text(rng, 100) for _ in range(20)]
    rows = [(t, True) for t in texts + fresh[:20] + twice] + [(t, False) for t in fresh[20:] + twice[:10]] + [(t, True) for t in twice[10:]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, learned boolean")
    scored = {r["doc_id"]: r for r in mixing_model.score(docs, docs.where("learned"), learned=F.col("learned")).collect()}
    assert len(scored) == len(rows)
    rate = collections.defaultdict(list)
    for i, (text, learned) in enumerate(rows):
        if text in fresh:
            rate["fresh"].append(scored[i]["score"] / scored[i]["n_tokens"])
        # The one learned copy of a text that is also scored unlearned is left out of its own score.
        elif text in twice and (text in twice[10:] or not learned):
            rate["copy"].append(scored[i]["score"] / scored[i]["n_tokens"])
    assert min(rate["copy"]) > max(rate["fresh"])
