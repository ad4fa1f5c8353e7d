"""Streaming reader of inbound messages with replay-safe deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convorec.sources.tables import INBOUND_MESSAGES, INBOUND_SCHEMA, table_path

def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def inbound_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the inbound table; a folder of part files is read file by file."""
    path = table_path(source_dir, INBOUND_MESSAGES)
    reader = spark.readStream.schema(INBOUND_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{INBOUND_MESSAGES}.parquet").parquet(source_dir)
    return reader.parquet(path)


def distinct_stream(arrivals: DataFrame) -> DataFrame:
    """Drop identical copies of a seq, also across micro-batches.

    Files may land in any order, so there is no watermark: an arrival counts
    however late its file comes. The state holds one key per seq.
    """
    return arrivals.dropDuplicates(["seq"])
