"""Copies of whole texts, which only need to be recognised, in the removal of repeated strings."""

import random

import numpy as np
from pyspark.sql import functions as F

from convorec.llm import repeated_text


def _want(rows, length=50):
    """Kept bytes of each row, by looking up every string."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1) if i is not None else ():
            first[data[p : p + length]] = min(i, first.get(data[p : p + length], i))
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - length + 1) if i is not None else ():
            if first[data[p : p + length]] < i:
                gone[p : p + length] = True
        yield i, bytes(b for b, g in zip(data, gone) if not g)


def test_copies_are_removed_whole_and_not_searched(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))  # made up for the test
    texts = [text(rng.randint(30, 300)) for _ in range(40)]
    rows = list(enumerate(texts + texts[:30] + [texts[0][:120] + text(40), "short", "short", None, ""]))
    rows += [(3, texts[3]), (3, texts[9]), (None, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r["doc_id"], bytes(r["kept"])) for r in repeated_text.remove_repeats(docs).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(got, key=order) == sorted(_want(rows), key=order)

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id", "text").alias("name"))
    originals, _ = repeated_text._originals(named, 50)
    assert np.bitwise_count(originals).sum() == len({t for _, t in rows if t and len(t.encode()) >= 50})


def test_filters_grow_with_the_text(spark):
    sized = lambda n: repeated_text._originals(
        spark.range(n).select("id", F.repeat(F.col("id").cast("string"), 20000).alias("text"), F.xxhash64("id").alias("name")), 50)[1]
    assert sized(2000) >= sized(200) + 3
