"""Streaming jobs. Each runs its queries to completion with an availableNow
trigger and a checkpoint in the table store, then returns the sink's rows.

Sinks are append-only logs keyed by micro-batch id: a micro-batch replayed
after a failure writes the same rows under the same batch id, and readers
keep one commit per batch id, so nothing is counted twice. Where a sink holds
running state (the summary, window counts, sessions), each batch writes the
new values of the keys it changed and readers take, per key, the row of the
greatest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convorec.operators import engagement as eng
from convorec.operators import interactions, state, validate
from convorec.sources import tables
from convorec.sources.store import TableStore
from convorec.streaming.source import distinct_stream, inbound_stream

PAIR = ["user_id", "campaign_id"]
SESSION_GAP_SECONDS = 300
DEDUP_WINDOW_SECONDS = 24 * 3600


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def latest_per_key(log: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Rows of the greatest batch id per key (merge-on-read of a keyed log)."""
    cols = [c for c in log.columns if c not in keys]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return agg.select(*keys, "_r.*").drop(order)


def _accepted_clean(batch: DataFrame) -> DataFrame:
    v = validate.with_validation(batch)
    return interactions.clean_interactions(v.filter("accepted").drop("error", "accepted"))


# -- ingest ------------------------------------------------------------------

def ingest_message_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the interaction summary current from the inbound stream.

    Two streaming queries share the deduplicated source: one writes dead
    letters, interactions (by run_id) and a ledger row per micro-batch; the
    other keeps the per-pair aggregate in Spark's state store (update mode)
    and appends changed pairs to the summary and edge logs.
    """
    store = TableStore.for_source(spark, source_dir)
    arrivals = distinct_stream(inbound_stream(spark, source_dir, max_files_per_trigger))

    def write_batch(df: DataFrame, batch_id: int):
        v = validate.with_validation(df).withColumn("batch_id", F.lit(batch_id))
        v = v.persist()
        accepted = interactions.clean_interactions(v.filter("accepted").drop("error", "accepted", "batch_id"))
        cid = store.write(
            v.filter(~F.col("accepted")).select("seq", "run_id", validate.dead_letter_payload().alias("payload"),
                                                "error", "batch_id"),
            "stream_dead_letters", key="batch_id")
        # Runs are small and as many as the input is long, so they lie in order in few files, not in a folder each.
        store.write(accepted.repartitionByRange("run_id").withColumn("batch_id", F.lit(batch_id)), "stream_interactions",
                    key="batch_id", sort_within=["run_id"], commit_id=cid)
        ledger = v.agg(F.count("*").alias("records_in"), F.count_if("accepted").alias("records_ok")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "records_in", "records_ok",
            (F.col("records_in") - F.col("records_ok")).alias("records_dlq"),
            F.when(F.col("records_in") == F.col("records_ok"), "success").otherwise("partial").alias("status"),
        )
        store.write(ledger, "stream_ledger", key="batch_id", commit_id=cid)
        v.unpersist()

    _run(arrivals.writeStream.foreachBatch(write_batch), store.stream_checkpoint("ingest_arrivals"))

    accepted = _accepted_clean(arrivals)
    stats = eng.pair_stats(accepted)

    def write_state(df: DataFrame, batch_id: int):
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.write(df, "stream_pair_stats", key="batch_id")

    _run(stats.writeStream.outputMode("update").foreachBatch(write_state), store.stream_checkpoint("ingest_summary"))
    current = latest_per_key(store.read("stream_pair_stats", key="batch_id"), PAIR)
    return eng.summary_from_stats(current).select(*eng.SUMMARY_COLUMNS)


def stream_engaged_with_edges(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """engaged_with edges kept in step with the streamed summary (runs the ingest stream first)."""
    ingest_message_stream(spark, source_dir, max_files_per_trigger)
    store = TableStore.for_source(spark, source_dir)
    current = latest_per_key(store.read("stream_pair_stats", key="batch_id"), PAIR)
    return eng.edges_from_stats(current).select(*eng.EDGE_COLUMNS)


# -- dedup -------------------------------------------------------------------

DEDUP_STATE_SCHEMA = (
    "message_id string, unnamed bigint, bucket bigint, "
    "first struct<seq: bigint, run_id: string, received_at: timestamp>, last timestamp, batch_id bigint"
)
DEDUP_PIECE = ["message_id", "unnamed", "bucket"]


def dedup_pieces(arrivals: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """First arrival and last time per message id and window-wide bucket of time, combined map-side.

    Inside a piece every arrival but the first comes within the window of the one before it.
    So an id has no more pieces than windows in its time span, however many rows it has.
    Arrivals without an id are pieces of their own.
    """
    return arrivals.groupBy(
        "message_id", F.when(F.col("message_id").isNull(), F.col("seq")).alias("unnamed"),
        F.floor(F.unix_micros("received_at") / F.lit(window_seconds * 1_000_000)).alias("bucket"),
    ).agg(F.min(F.struct("seq", "run_id", "received_at")).alias("first"), F.max("received_at").alias("last"))


def first_of_window(pieces: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Arrivals whose message id had no arrival in the window before them, from pieces of any batches."""
    merged = pieces.groupBy(*DEDUP_PIECE).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("message_id", "unnamed").orderBy("bucket"))
    gap = F.unix_micros("first.received_at") - F.unix_micros("before")
    return merged.withColumn("before", before).filter(
        F.col("before").isNull() | (gap > F.lit(window_seconds * 1_000_000))
    ).select("first.seq", "first.run_id", "message_id")


def stream_dedup(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop repeated arrivals of a message id within 24 hours of the previous one.

    Files may come in any order. Each batch adds its pieces to the state, and the kept
    arrivals are read off all pieces, so a late file can still displace a later arrival.
    Identical copies of an arrival fall into one piece.
    """
    store = TableStore.for_source(spark, source_dir)
    arrivals = inbound_stream(spark, source_dir, max_files_per_trigger).select("seq", "run_id", "message_id", "received_at")

    def write(df: DataFrame, batch_id: int):
        store.write(dedup_pieces(df).withColumn("batch_id", F.lit(batch_id).cast("bigint")), "stream_dedup_state", key="batch_id")

    _run(arrivals.writeStream.foreachBatch(write), store.stream_checkpoint("dedup"))
    return first_of_window(store.read("stream_dedup_state", key="batch_id", empty_schema=DEDUP_STATE_SCHEMA))


# -- windows -----------------------------------------------------------------

def stream_interaction_rollup(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted messages per user and campaign in five-minute event-time windows.

    Late events update their window whatever their lateness, so the window
    state is kept (update mode, no event-time watermark) and each batch
    appends the new counts of the windows it touched.
    """
    store = TableStore.for_source(spark, source_dir)
    accepted = _accepted_clean(distinct_stream(inbound_stream(spark, source_dir, max_files_per_trigger)))
    counts = accepted.filter(F.col("event_time").isNotNull()).groupBy(
        F.window("event_time", "5 minutes").alias("w"), "user_id", "campaign_id"
    ).agg(F.count("*").alias("interactions"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "user_id", "campaign_id", "interactions")

    def write(df: DataFrame, batch_id: int):
        store.write(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "stream_rollup", key="batch_id")

    _run(rows.writeStream.outputMode("update").foreachBatch(write), store.stream_checkpoint("rollup"))
    log = store.read("stream_rollup", key="batch_id")
    return latest_per_key(log, ["window_start", "user_id", "campaign_id"]).select(
        "window_start", "window_end", "user_id", "campaign_id", "interactions"
    )


# -- sessions ----------------------------------------------------------------

SESSION_LOG_SCHEMA = (
    "user_id string, session_start timestamp, last_event timestamp, messages bigint, "
    "campaign_ids array<string>, batch_id bigint"
)


def session_pieces(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Collapse events into per-user pieces of one gap-wide time bucket.

    Any two events in one bucket are less than a gap apart, so a bucket never
    spans two sessions. The aggregation is combined map-side, so a user who
    sends a large share of all messages collapses before the shuffle, and the
    pieces per user are bounded by time span / gap, not by message volume.
    """
    bucket = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000))
    return events.groupBy("user_id", bucket.alias("_b")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("last_event"),
        F.count("*").alias("messages"), F.collect_set("campaign_id").alias("campaign_ids"),
    ).drop("_b")


def merge_sessions(intervals: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge (user, start, last, messages, campaign_ids) intervals closer than the gap.

    A new session starts where an interval begins more than the gap after
    the latest end seen so far for that user.
    """
    w = Window.partitionBy("user_id").orderBy("session_start", "last_event")
    prev_end = F.max("last_event").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_interval(secs=F.lit(gap_seconds))
    starts = intervals.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("session_start") > prev_end + gap), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("user_id", "_grp").agg(
        F.min("session_start").alias("session_start"), F.max("last_event").alias("last_event"),
        F.sum("messages").alias("messages"),
        F.array_distinct(F.flatten(F.collect_list("campaign_ids"))).alias("campaign_ids"),
    ).drop("_grp")


def stream_sessions(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Conversation sessions per user, split by more than 300 seconds of silence.

    Each micro-batch collapses its events into bucket pieces, then re-merges
    only the users it touched: their stored sessions plus the new pieces, and
    appends those users' new session list.
    """
    store = TableStore.for_source(spark, source_dir)
    accepted = _accepted_clean(distinct_stream(inbound_stream(spark, source_dir, max_files_per_trigger)))
    events = accepted.filter(F.col("event_time").isNotNull()).select("user_id", "event_time", "campaign_id")

    def write(df: DataFrame, batch_id: int):
        new = session_pieces(df)
        old = current_sessions(store, before=batch_id)
        touched = new.select("user_id").distinct()
        prior = old.join(touched, "user_id", "left_semi")
        merged = merge_sessions(prior.unionByName(new))
        store.write(merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "stream_sessions", key="batch_id")

    _run(events.writeStream.foreachBatch(write), store.stream_checkpoint("sessions"))
    s = current_sessions(store)
    return s.select(
        "user_id", "session_start",
        (F.col("last_event") + F.make_interval(secs=F.lit(SESSION_GAP_SECONDS))).alias("session_end"),
        "messages", F.size("campaign_ids").cast("bigint").alias("campaigns"),
    )


def current_sessions(store: TableStore, before: int | None = None) -> DataFrame:
    """Sessions of every user from the batch that last rewrote that user.

    With `before`, only batches with a smaller id count, so that a retried batch
    does not merge its events onto its own earlier output.
    """
    log = store.read("stream_sessions", key="batch_id", empty_schema=SESSION_LOG_SCHEMA)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    last = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["user_id", "batch_id"], "left_semi").drop("batch_id")


# -- invalidation ------------------------------------------------------------

def stream_invalidate_results(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop stored results whose user sent an accepted message while they were live.

    The stream keeps the accepted arrival times of every user. Each call checks the
    stored results with all of them, those consumed by earlier calls included.
    """
    store = TableStore.for_source(spark, source_dir)
    stored = state.materialize_recommendations(tables.response_log(spark, source_dir))
    store.write(stored, "stream_stored_results")
    snapshot = store.read("stream_stored_results")
    accepted = _accepted_clean(distinct_stream(inbound_stream(spark, source_dir, max_files_per_trigger)))
    arrivals = accepted.select("user_id", "received_at")

    def write(df: DataFrame, batch_id: int):
        store.write(df.distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint")), "stream_user_arrivals",
                    key="batch_id")

    _run(arrivals.writeStream.foreachBatch(write), store.stream_checkpoint("invalidate"))
    seen = store.read("stream_user_arrivals", key="batch_id",
                      empty_schema="user_id string, received_at timestamp, batch_id bigint").alias("a")
    live = ((F.col("s.user_id") == F.col("a.user_id")) & (F.col("a.received_at") >= F.col("s.stored_at"))
            & (F.col("a.received_at") < F.col("s.expires_at")))
    kept = snapshot.alias("s").join(seen, live, "left_anti")
    gone = snapshot.alias("s").join(seen, live, "left_semi").select("user_id").distinct()
    as_of = tables.inbound_messages(spark, source_dir).agg(F.max("received_at")).scalar()
    sessions = state.latest_sessions(tables.session_writes(spark, source_dir), as_of)
    store.write(state.drop_users(sessions, gone), "stream_sessions_after_invalidation")
    return kept.select("user_id", "top_k", "request_id", "stored_at", "expires_at")

