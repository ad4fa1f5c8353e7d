"""Steps over whole texts give out their rows block by block, however many texts a batch holds."""

import numpy as np
import pyarrow as pa
import pytest

from convorec.llm import shared, similar_sets
from convorec.llm.textblocks import BLOCK_BYTES


@pytest.mark.parametrize("step", ["described", "read"])
def test_sets_of_a_batch_are_given_out_in_blocks(spark, monkeypatch, step):
    steps = []
    monkeypatch.setattr(similar_sets, "map_batches", lambda docs, function, schema: steps.append(function))
    monkeypatch.setattr(similar_sets, "written", lambda table: table)
    monkeypatch.setattr(similar_sets, "hash_bitmap", lambda *_: np.full(1 << 4, ~np.uint64(0)))
    docs = spark.range(1).selectExpr("id", "'' AS text")
    if step == "described":
        similar_sets._described(docs, "bigint", np.zeros(1 << 4, dtype=np.uint64), 3, 90)
    else:
        similar_sets._read_sets(docs, spark.range(1).selectExpr("id AS a", "id AS b"), lambda own: own.view(np.int64), "", 3)

    # Texts made up for this test: numbers as words, each text a third of a block long.
    texts = [" ".join(str(n * 10**6 + i) for i in range(BLOCK_BYTES // 3 // 8)) for n in range(1, 9)]
    ids = pa.array(range(8), pa.int64())
    given_out = list(steps[0](pa.record_batch([ids, pa.array(texts), ids], ["id", "text", "key"])))
    assert [i for out in given_out for i in out["id"].to_pylist()] == list(range(8))
    assert max(len(out["id"]) for out in given_out) <= 3


def test_frequent_values_are_those_counted():
    parts = [np.array(p, dtype=np.uint64) for p in ([5, 1, 5], [2, 5, 1], [], [1, 5, 9, 9])]
    assert similar_sets._frequent(parts, 3).tolist() == [1, 5]
    assert not parts
    assert not len(similar_sets._frequent([np.array([4], dtype=np.uint64)], 3))


def test_written_steps_send_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('text', 600) AS text")
    sent = shared.written(texts.mapInArrow(sizes, "n bigint, size bigint")).collect()
    assert sum(r["n"] for r in sent) == 6000
    assert max(r["size"] for r in sent) < 1.1 * shared.BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
