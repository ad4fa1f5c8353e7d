"""Ingest runs stored in all tables at once, and the recovery of crashed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.functions.vectors import DIMENSION
from convorec.operators import engagement, graph, increments, interactions, runs, state, validate, vectors
from convorec.plans.common import Inputs
from convorec.plans.ingest import DEAD_LETTER_COLUMNS
from convorec.sources import tables
from convorec.sources.joint import RUNS, JointTables
from convorec.sources.store import shared_folder

RUN_SCHEMA = "run_id string, records_in bigint, checksum bigint"
PAIR_SCHEMA = (
    "run_id string, user_id string, campaign_id string, interaction_count bigint, first_seq bigint, last_seq bigint, "
    "last_seen_text string, channel string, first_seen timestamp, last_received timestamp, "
    "last_arrival_received timestamp, lineage_id string"
)
INTENT_SCHEMA = "run_id string, user_id string, campaign_id string, intent string"
FINISH_SCHEMA = (
    "run_id string, started_at timestamp, finished_at timestamp, records_in bigint, records_ok bigint, "
    "records_dlq bigint, status string"
)


def stored_runs(inp: Inputs) -> JointTables:
    return JointTables(inp.store, "run_tables")


def _arrivals_per_run(inbound: DataFrame) -> DataFrame:
    """Per run: its arrivals and a checksum that tells whether any came or went."""
    return inbound.select("run_id", "seq").distinct().groupBy("run_id").agg(
        F.count("*").alias("records_in"), F.bit_xor(F.xxhash64("seq")).alias("checksum"))


def _store_runs(inp: Inputs, asked: DataFrame, finish: bool = False) -> None:
    """Store the asked runs (run_id, started_at if they are to be finished) in all tables, visible at once.

    Every table but the first is derived from the interactions as stored, so the arrivals
    are validated once for them. With `finish`, the same publication closes the runs.
    """
    store = stored_runs(inp)
    batch = store.begin()
    inbound = inp.inbound.join(asked.select("run_id"), "run_id", "left_semi")
    accepted = batch.write("interactions", interactions.clean_interactions(validate.accepted_arrivals(inbound)))
    batch.write("dead_letters", validate.dead_letters(inbound))
    batch.write("message_vectors", vectors.require_dimension(vectors.usable_vectors(inp.raw_vectors, accepted), DIMENSION))
    batch.write("pairs", engagement.pair_stats(accepted, "run_id"))
    batch.write("intents", accepted.select("run_id", "user_id", "campaign_id", "intent").distinct())

    results, sessions = store.snapshot("results"), store.snapshot("sessions")
    if results is None:
        results = state.materialize_recommendations(tables.response_log(inp.spark, inp.source_dir))
        sessions = state.latest_sessions(tables.session_writes(inp.spark, inp.source_dir), inp.latest_arrival)
    batch.write("results", state.drop_users(results, accepted))
    batch.write("sessions", state.drop_users(sessions, accepted))

    counts = _arrivals_per_run(inbound)
    if finish:
        ok = accepted.groupBy("run_id").agg(F.count("*").alias("ok"))
        number = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
        rejected = number("records_in") - number("ok")
        batch.write("finishes", asked.join(counts, "run_id", "left").join(ok, "run_id", "left").select(
            "run_id", "started_at", F.current_timestamp().alias("finished_at"), number("records_in").alias("records_in"),
            number("ok").alias("records_ok"), rejected.alias("records_dlq"),
            F.when(rejected == 0, "success").otherwise("partial").alias("status")))
    batch.publish(asked.select("run_id").join(counts, "run_id", "left").select(
        "run_id", F.coalesce("records_in", F.lit(0).cast("bigint")).alias("records_in"), "checksum"))


def interactions_of_runs(inp: Inputs) -> DataFrame:
    return stored_runs(inp).read("interactions", interactions.INTERACTION_SCHEMA).select(*interactions.INTERACTION_COLUMNS)


def dead_letters_of_runs(inp: Inputs) -> DataFrame:
    return stored_runs(inp).read("dead_letters", "seq bigint, run_id string, payload string, error string").select(*DEAD_LETTER_COLUMNS)


def vectors_of_runs(inp: Inputs) -> DataFrame:
    return stored_runs(inp).read("message_vectors", f"{vectors.VECTOR_STORE_SCHEMA}, run_id string")


def summary_of_runs(inp: Inputs) -> DataFrame:
    """The interaction summary over all published runs, whatever order they were stored in."""
    return engagement.summary_from_stats(increments.add_up_pair_stats(stored_runs(inp).read("pairs", PAIR_SCHEMA)))


def edges_of_runs(inp: Inputs) -> dict[str, DataFrame]:
    """The graph's edges over all published runs, by kind."""
    store = stored_runs(inp)
    intents = store.read("intents", INTENT_SCHEMA)
    pairs = increments.add_up_pair_stats(store.read("pairs", PAIR_SCHEMA))
    return {"engaged_with": engagement.edges_from_stats(pairs), "targets": graph.targets_edges(intents),
            "expressed": graph.expressed_edges(intents)}


def finished_recoveries(inp: Inputs) -> DataFrame:
    """The entries that closed crashed runs; they stay when a run is stored again later."""
    return stored_runs(inp).read("finishes", FINISH_SCHEMA, listed_in="finishes")


def publish_run_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every run whose arrivals are not stored yet; per run, what each store holds of it.

    Documents, vectors, graph and summary of a run become visible together. Summary and
    engaged_with edges are two views of one table of pair totals per run. The senders' stored
    results and sessions are dropped with the same publication. Runs stored as they are now
    are left alone, so a rerun writes nothing; vectors embedded later are stored with the
    next change of their run.
    """
    inp = Inputs(spark, source_dir)
    shared_folder(spark)
    now = _arrivals_per_run(inp.inbound)
    known = stored_runs(inp).read(RUNS, RUN_SCHEMA)
    changed = now.join(known, ["run_id", "records_in", "checksum"], "left_anti").select("run_id").checkpoint(eager=True)
    if not changed.isEmpty():
        _store_runs(inp, changed)
    store = stored_runs(inp)
    counted = lambda rows, name: rows.groupBy("run_id").agg(F.count("*").alias(name))
    pairs = store.read("pairs", PAIR_SCHEMA).groupBy("run_id").agg(F.sum("interaction_count").alias("summary"))
    out = (store.read(RUNS, RUN_SCHEMA).select("run_id")
           .join(counted(interactions_of_runs(inp), "documents"), "run_id", "left")
           .join(counted(vectors_of_runs(inp), "vectors"), "run_id", "left").join(pairs, "run_id", "left"))
    number = lambda name, alias: F.coalesce(name, F.lit(0).cast("bigint")).alias(alias)
    return out.select("run_id", number("documents", "documents"), number("vectors", "vectors"),
                      number("summary", "graph"), number("summary", "summary"))


def recover_crashed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every crashed run again as a whole and close it; one row per crashed run.

    A crashed run is one that the ledger still shows as running. Its rows in all tables, however
    many a stopped ingest left there, are replaced together with the entry that finishes it, so
    the run stays 'running' until everything is stored. Recovered runs are not touched again.
    """
    inp = Inputs(spark, source_dir)
    shared_folder(spark)
    crashed = runs.run_ledger(tables.run_log(spark, source_dir)).where("status = 'running'").select("run_id", "started_at")
    open_runs = crashed.join(finished_recoveries(inp), "run_id", "left_anti").checkpoint(eager=True)
    if not open_runs.isEmpty():
        _store_runs(inp, open_runs, finish=True)
    return finished_recoveries(inp).join(crashed.select("run_id"), "run_id", "left_semi").select(
        "run_id", "started_at", "records_in", "records_ok", "records_dlq", "status")


def ledger_with_recoveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run ledger in which recovered runs show how they were finished."""
    ledger = runs.run_ledger(tables.run_log(spark, source_dir))
    finished = finished_recoveries(Inputs(spark, source_dir))
    closed = finished.join(ledger.where("status = 'running'").select("run_id"), "run_id", "left_semi")
    return ledger.join(closed.select("run_id"), "run_id", "left_anti").unionByName(closed.select(*ledger.columns))


def compact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the files that runs leave in the written tables; rows and files of each table."""
    store = Inputs(spark, source_dir).store
    names = ("interactions", "dead_letters", "message_vectors")
    counts = [(name, *(store.compact(name, "run_id", "seq") if store.exists(name) else (0, 0, 0))) for name in names]
    return spark.createDataFrame(counts, "table_name string, rows bigint, files_before bigint, files_after bigint")
