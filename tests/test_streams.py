"""Streams give the batch answer after any split into micro-batches and a restart."""

import os
import tempfile

import pytest

from convorec.plans import sql_statements as sql
from convorec.sources.store import TableStore
from convorec.streaming import jobs
from tests.compare import assert_match
from tests.conftest import data_dir, duck_for
from tests.helpers import arrival, source_folder

PARTS = 4


def _split_copy(spark, source: str) -> tuple[str, list]:
    """A folder whose inbound table is a directory of seq-ordered part files.

    The parts are built from the source table (split by seq ranges); the other
    tables are linked unchanged. Returns the folder and the part frames.
    """
    folder = tempfile.mkdtemp(prefix="convorec-stream-src-")
    for name in ("response_log", "session_writes"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    inbound = spark.read.parquet(os.path.join(source, "inbound_messages.parquet"))
    bounds = inbound.approxQuantile("seq", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None] + bounds + [None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = None
        if lo is not None:
            cond = inbound.seq > lo
        if hi is not None:
            c2 = inbound.seq <= hi
            cond = c2 if cond is None else (cond & c2)
        parts.append(inbound.filter(cond).orderBy("seq"))
    return folder, parts


def _append_part(folder, part):
    part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "inbound_messages.parquet"))


STREAMS = [
    ("ingest_message_stream", jobs.ingest_message_stream, sql.INGEST_MESSAGE_STREAM, ["user_id", "campaign_id"]),
    ("stream_dedup", jobs.stream_dedup, sql.STREAM_DEDUP, ["seq"]),
    ("stream_interaction_rollup", jobs.stream_interaction_rollup, sql.STREAM_INTERACTION_ROLLUP,
     ["window_start", "user_id", "campaign_id"]),
    ("stream_sessions", jobs.stream_sessions, sql.STREAM_SESSIONS, ["user_id", "session_start"]),
    ("stream_invalidate_results", jobs.stream_invalidate_results, sql.STREAM_INVALIDATE_RESULTS,
     ["user_id", "top_k"]),
    ("stream_engaged_with_edges", jobs.stream_engaged_with_edges, sql.STREAM_ENGAGED_WITH_EDGES,
     ["user_id", "campaign_id"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement,key", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_equals_batch_after_restart(spark, folder_name, name, job, statement, key):
    source = os.path.join(data_dir(), folder_name)
    if not os.path.isdir(source):
        pytest.skip(f"{source} not present")
    folder, parts = _split_copy(spark, source)
    for p in parts[:2]:
        _append_part(folder, p)
    job(spark, folder, max_files_per_trigger=1).collect()
    for p in parts[2:]:
        _append_part(folder, p)
    job(spark, folder, max_files_per_trigger=1).collect()
    final = job(spark, folder, max_files_per_trigger=1)
    assert_match(final, duck_for(source).sql(statement), key)


def test_copies_are_dropped_whatever_the_order_of_files(spark):
    source = os.path.join(data_dir(), "sf0.01")
    folder, parts = _split_copy(spark, source)
    for p in (parts[3], parts[0], parts[2], parts[1]):
        _append_part(folder, p)
        jobs.stream_dedup(spark, folder)
    assert_match(jobs.stream_dedup(spark, folder), duck_for(source).sql(sql.STREAM_DEDUP), ["seq"])


@pytest.mark.parametrize("job", [jobs.ingest_message_stream, jobs.stream_engaged_with_edges])
def test_streamed_runs_share_files(spark, job):
    path = source_folder(spark, [arrival(i, f"u{i % 5}", run_id=f"r{i % 60}") for i in range(180)])
    counted = "interaction_count" if job is jobs.ingest_message_stream else "weight"
    assert sum(r[counted] for r in job(spark, path).collect()) == 180
    stored = TableStore.for_source(spark, path).read("stream_interactions", key="batch_id")
    assert stored.groupBy("run_id").count().where("count = 3").count() == 60
    assert len(stored.inputFiles()) <= 8
