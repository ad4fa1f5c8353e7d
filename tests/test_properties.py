"""Properties: any split into batches equals one batch, and partitioning does not change results.

The arrivals here are made up for the tests.
"""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from convorec.operators import engagement as eng
from convorec.operators.increments import merge_pair_states, uncovered
from convorec.operators.interactions import clean_interactions
from convorec.operators.validate import accepted_arrivals
from convorec.sources.tables import INBOUND_SCHEMA
from tests.helpers import arrival

COLS = ["user_id", "campaign_id", "interaction_count", "first_seq", "last_seq", "last_seen_text", "channel",
        "lineage_id"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["c1", "c2"]),
              st.sampled_from(["web", "email", None]), st.booleans()),
    min_size=1, max_size=25,
)


def _interactions(spark, specs):
    rows = []
    for i, (u, c, ch, copy) in enumerate(specs, start=1):
        r = arrival(i, user_id=u, campaign_id=c, channel=ch, timestamp=f"2026-01-{(i % 27) + 1:02d}T00:00:00Z")
        rows.append(r)
        if copy:
            rows.append(r)
    df = spark.createDataFrame(rows, INBOUND_SCHEMA)
    return clean_interactions(accepted_arrivals(df))


@settings(max_examples=8, deadline=None)
@given(specs=rows_strategy, cut=st.integers(min_value=0, max_value=26))
def test_merge_of_any_cut_equals_one_batch(spark, specs, cut):
    inter = _interactions(spark, specs)
    whole = eng.pair_stats(inter).select(*COLS)
    old = eng.pair_stats(inter.filter(F.col("seq") <= cut))
    delta = eng.pair_stats(uncovered(inter.filter(F.col("seq") > cut), old))
    merged = merge_pair_states(old, delta).select(*COLS)
    assert sorted(merged.collect()) == sorted(whole.collect())
    again = merge_pair_states(eng.pair_stats(inter), eng.pair_stats(uncovered(inter, eng.pair_stats(inter))))
    assert sorted(again.select(*COLS).collect()) == sorted(whole.collect())


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from convorec.plans import recommend

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(recommend.recommend_graph_only(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(recommend.recommend_graph_only(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0


def test_valid_plus_rejected_is_input(spark):
    import os

    from convorec.plans import ingest

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    v = ingest.validate_messages(spark, folder)
    n_in = spark.read.parquet(os.path.join(folder, "inbound_messages.parquet")).select("seq").distinct().count()
    assert v.count() == n_in
    counts = ingest.validation_counts_by_run(spark, folder).agg(
        F.sum("records_in"), F.sum("records_ok"), F.sum("records_dlq")).first()
    assert counts[0] == n_in and counts[1] + counts[2] == n_in
