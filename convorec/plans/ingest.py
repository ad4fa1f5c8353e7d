"""Ingest jobs: validation, dead letters, the interactions table and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.functions.json import as_json_string, parse_object
from convorec.operators import embed, engagement, graph, increments, interactions, payloads, state, validate, vectors
from convorec.plans.common import Inputs
from convorec.sources import tables
from convorec.sources.json_arrays import read_json_arrays
from convorec.sources.store import TableStore

DEAD_LETTER_COLUMNS = ("seq", "run_id", "payload", "error")
LEDGER_COLUMNS = ("run_id", "records_in", "records_ok", "records_dlq", "status")
LEDGER_SCHEMA = "run_id string, records_in bigint, records_ok bigint, records_dlq bigint, status string"


def validate_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted flag and full error text of every distinct arrival."""
    return validate.validate_messages(Inputs(spark, source_dir).inbound)


def write_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write cleaned accepted arrivals partitioned by run and return the current table.

    Each run's rows replace that run's earlier rows, so rerunning is a no-op
    for readers.
    """
    inp = Inputs(spark, source_dir)
    inp.store.write(inp.interactions, "interactions", key="run_id")
    return inp.store.read("interactions", key="run_id").select(*interactions.INTERACTION_COLUMNS)


def interactions_written_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the interactions table and report the rows stored per run."""
    inp = Inputs(spark, source_dir)
    inp.store.write(inp.interactions, "interactions", key="run_id")
    return inp.store.read("interactions", key="run_id").groupBy("run_id").agg(F.count("*").alias("rows"))


def dead_letter_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every rejected arrival with its original payload and error."""
    inp = Inputs(spark, source_dir)
    inp.store.write(validate.dead_letters(inp.inbound), "dead_letters", key="run_id")
    return inp.store.read("dead_letters", key="run_id").select(*DEAD_LETTER_COLUMNS)


def validation_counts_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: arrivals, accepted, rejected and status."""
    return validate.validation_counts_by_run(Inputs(spark, source_dir).inbound)


def reject_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected arrivals per day, field and reason."""
    return validate.reject_reason_counts(Inputs(spark, source_dir).inbound)


def parse_message_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landing line parsed into the eight fields with its type errors."""
    parsed = payloads.parse_payloads(tables.raw_payloads(spark, source_dir))
    return parsed.select("payload_id", "file_name", "line_no", "parse_ok", *validate.RECORD_FIELDS, "type_errors")


def load_json_files(spark: SparkSession, *paths: str, folders: str = "") -> DataFrame:
    """Message records of JSON files that each hold one array of them, unvalidated.

    One row per element: its file, its position in the array, and the eight fields as
    written, null where the key is absent or holds no string. `folders` names columns kept
    in folders above the files (see `read_json_arrays`).
    """
    records = read_json_arrays(spark, *paths, folders=folders)
    parsed = records.withColumn("record", parse_object(F.col("element"), validate.RECORD_FIELDS))
    kept = [c for c in records.columns if c != "element"]
    return parsed.select(*kept, *[as_json_string(F.col("record")[f]).alias(f) for f in validate.RECORD_FIELDS])


def embed_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embed the stripped text of every accepted message with the default encoder."""
    inter = Inputs(spark, source_dir).interactions
    from convorec.functions.vectors import anomaly_reason, l2_norm

    emb = inter.select("seq", "user_id", embed.embedding_column(F.col("message")).alias("embedding"))
    return emb.withColumn("anomaly", anomaly_reason(F.col("embedding"), l2_norm(F.col("embedding"))).isNotNull())


def embed_profile_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embed 'user profile for <user_id>' for every known or asking user."""
    inp = Inputs(spark, source_dir)
    users = inp.accepted.select("user_id").unionByName(
        tables.response_log(spark, source_dir).select("user_id")
    ).distinct()
    text = F.concat(F.lit("user profile for "), F.col("user_id"))
    return users.select("user_id", text.alias("text"), embed.embedding_column(text).alias("embedding"))


def ingest_message_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest landing files end to end; one ledger row per file (run).

    Finished files are skipped, so a rerun writes nothing. New files are first
    entered in the ledger as running, and stay so if the ingest stops. The batch is
    validated once and checkpointed, then every table is written from it: dead
    letters, interactions, vectors (encoded text, anomalies left out), pair totals and
    intents. All are kept per file, so files may come in any order and a repeated
    ingest replaces what a stopped one left. The ledger is written last. Results
    stored for the senders are dropped, as they are out of date.
    """
    inp = Inputs(spark, source_dir)
    store = inp.store
    done = file_ledger(store).filter("status <> 'running'").select(F.col("run_id").alias("file_name"))
    raw = tables.raw_payloads(spark, source_dir).join(done, "file_name", "left_anti")
    started = raw.select(F.col("file_name").alias("run_id")).distinct().select(
        "run_id", *[F.lit(None).cast("bigint").alias(c) for c in LEDGER_COLUMNS[1:4]], F.lit("running").alias("status"))
    if started.isEmpty():
        return file_ledger(store)
    store.write(started, "file_ledger", key="run_id", key_in_data=True)
    checked = payloads.validate_payloads(payloads.parse_payloads(raw)).withColumn("run_id", F.col("file_name"))
    batch = checked.checkpoint(eager=True)
    cid = _store_files(store, batch)
    counts = batch.groupBy("run_id").agg(
        F.count("*").alias("records_in"), F.count_if(F.col("accepted")).alias("records_ok")
    ).select(
        "run_id", "records_in", "records_ok", (F.col("records_in") - F.col("records_ok")).alias("records_dlq"),
        F.when(F.col("records_in") == F.col("records_ok"), "success").otherwise("partial").alias("status"),
    )
    store.write(counts, "file_ledger", key="run_id", key_in_data=True, commit_id=cid)
    return file_ledger(store)


def _store_files(store: TableStore, batch: DataFrame, again: bool = False) -> int:
    """Write all tables of whole landing files from their validated lines; dead letters come last.

    When files are stored `again`, those without dead letters left get one row without seq,
    which replaces the dead letters that they had before.
    """
    rejected = batch.filter(~F.col("accepted")).select(
        F.col("payload_id").alias("seq"), "run_id", "payload", "error"
    )
    accepted = batch.filter(F.col("accepted")).select(
        F.col("payload_id").alias("seq"), "run_id", "received_at", *validate.RECORD_FIELDS
    )
    inter = interactions.clean_interactions(accepted)
    emb = inter.select("seq", "user_id", "message_id", "lineage_id", "run_id",
                       embed.embedding_column(F.col("message")).alias("raw"))
    checked_vec = vectors.with_vector_checks(emb.withColumnRenamed("raw", "embedding"))
    usable = checked_vec.filter(~F.col("anomaly")).select(
        "seq", "user_id", "message_id", "lineage_id", F.col("unit").alias("embedding"), "run_id"
    )

    # A landing file is small, so its run id stays a column rather than a folder.
    cid = store.write(inter, "file_interactions", key="run_id", key_in_data=True)
    store.write(vectors.require_dimension(usable), "file_message_vectors", key="run_id", key_in_data=True,
                commit_id=cid)

    store.write(engagement.pair_stats(inter, "run_id"), "file_pair_stats", key="run_id", key_in_data=True, commit_id=cid)
    intents = inter.select("run_id", "user_id", "campaign_id", "intent").distinct()
    store.write(intents, "file_intents", key="run_id", key_in_data=True, commit_id=cid)
    if store.exists("stored_results"):
        store.write(state.drop_users(store.read("stored_results"), inter.select("user_id")), "stored_results", commit_id=cid)
    if again:
        clean = batch.groupBy("run_id").agg(F.bool_and("accepted").alias("clean")).filter("clean").select("run_id")
        rejected = rejected.unionByName(clean, allowMissingColumns=True)
    store.write(rejected, "file_dead_letters", key="run_id", key_in_data=True, commit_id=cid)
    return cid


def replay_dead_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest rejected lines of landing files whose only fault is the type of a value; one row per rejected line.

    Numbers count as the text they were written as, nulls as absent fields. Lines that then pass
    move from the dead letters to all other tables, under their file's run. Whole files are stored
    again, which replaces their rows, so nothing is stored twice. Dead letters are written last: a stopped
    replay is done again, a finished one changes nothing. The ledger keeps the counts of the first ingest.
    """
    ingest_message_files(spark, source_dir)
    store = TableStore.for_source(spark, source_dir)
    raw = tables.raw_payloads(spark, source_dir)
    lines = payloads.repair_rejected(raw).select(
        "payload_id", F.col("file_name").alias("run_id"), "replayed",
        *[F.when(F.col("replayed"), F.col(c)).alias(c) for c in ("user_id", "campaign_id")], "error_fields",
    ).checkpoint(eager=True)
    waiting = file_dead_letters(store).select(F.col("seq").alias("payload_id"))
    files = lines.filter("replayed").join(waiting, "payload_id", "left_semi").select(F.col("run_id").alias("file_name")).distinct()
    files = files.checkpoint(eager=True)
    if not files.isEmpty():
        repaired = payloads.parse_payloads(raw.join(files, "file_name", "left_semi"), repair_types=True)
        batch = payloads.validate_payloads(repaired).withColumn("run_id", F.col("file_name"))
        _store_files(store, batch.checkpoint(eager=True), again=True)
    return lines


def file_dead_letters(store: TableStore) -> DataFrame:
    """Lines of landing files that could not be ingested."""
    schema = "seq bigint, run_id string, payload string, error string"
    rows = store.read("file_dead_letters", key="run_id", key_in_data=True, empty_schema=schema)
    return rows.filter(F.col("seq").isNotNull()).select(*DEAD_LETTER_COLUMNS)


def file_ledger(store: TableStore) -> DataFrame:
    """One row per landing file; files whose ingest has not finished are running."""
    return store.read("file_ledger", key="run_id", key_in_data=True, empty_schema=LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def _of_finished_files(store: TableStore, table: str) -> DataFrame:
    finished = file_ledger(store).filter("status <> 'running'").select("run_id")
    return store.read(table, key="run_id", key_in_data=True).join(finished, "run_id", "left_semi")


def file_summary(store: TableStore) -> DataFrame:
    """Interaction summary of all finished landing files."""
    return engagement.summary_from_stats(increments.add_up_pair_stats(_of_finished_files(store, "file_pair_stats")))


def file_edges(store: TableStore) -> dict[str, DataFrame]:
    """Edges of the graph of all finished landing files, by kind."""
    intents = _of_finished_files(store, "file_intents")
    pairs = increments.add_up_pair_stats(_of_finished_files(store, "file_pair_stats"))
    return {"engaged_with": engagement.edges_from_stats(pairs), "targets": graph.targets_edges(intents),
            "expressed": graph.expressed_edges(intents)}
