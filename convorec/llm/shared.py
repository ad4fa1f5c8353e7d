"""Helpers shared by the text operators: written tables, hash bitmaps and components."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.sources.store import shared_folder

_MADE: list[tuple[SparkSession, str, DataFrame]] = []

# Most bytes of an Arrow batch that is sent to Python. A batch of 10,000 long texts would be
# held several times over by the executor and by its Python process.
BATCH_BYTES = 1 << 22


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the Arrow batches of the jobs that are run inside by their size, unless the session sets a bound itself."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(name)


def written(df: DataFrame, *folders: str) -> DataFrame:
    """Write `df` to a fresh folder of the cluster's shared storage and read it back.

    Columns named in `folders` become folders, so that readers open only the values
    they filter by. This cuts the lineage, so a lost executor costs no recomputation, and steps
    that read the rows twice do not make them twice. Folders made here are removed
    when the driver program ends.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/text-steps/{uuid.uuid4().hex}"
    free_shuffles(spark)
    with small_batches(spark):
        df.write.partitionBy(*folders).parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _MADE.append((spark, folder, table))
    return table


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once their plans are collected."""
    spark._jvm.System.gc()


def release(*tables: DataFrame) -> None:
    """Remove tables made by `written` that no later step reads."""
    ended = [m for m in _MADE if any(m[2] is t for t in tables)]
    _MADE[:] = [m for m in _MADE if not any(m[2] is t for t in tables)]
    for spark, folder, _ in ended:
        _remove(spark, folder)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _remove_made() -> None:
    for spark, folder, _ in _MADE:
        try:
            _remove(spark, folder)
        except Exception:  # the session has ended before the program
            return


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply a function from one Arrow batch to dictionaries of output columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in function(batch):
                yield pa.RecordBatch.from_arrays([_as(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def _as(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return values.cast(kind)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, type=kind)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_bitmap(hashes: DataFrame, column: str, log_bits: int = 26) -> np.ndarray:
    """A fixed-size set of hashes (int or bigint) that may also answer yes for a few others.

    Its size does not depend on the data: 2**`log_bits` bits. Operators use it to
    leave out work early and stay exact whatever it answers.
    """
    size = 1 << (log_bits - 6)
    rows = (
        hashes.select(
            F.expr(f"shiftrightunsigned(`{column}`, 6) & {size - 1}L").alias("slot"),
            F.expr(f"shiftleft(1L, cast(`{column}` & 63 AS int))").alias("bit"),
        )
        .groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    )
    with small_batches(hashes.sparkSession):
        rows = rows.toArrow()
    free_shuffles(hashes.sparkSession)
    bits = np.zeros(size, dtype=np.uint64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes are in a set made by `hash_bitmap`."""
    slots = (hashes >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return (bits[slots] >> (hashes & np.uint64(63))) & np.uint64(1) != 0


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph of links (a, b).

    Returns (id, component) for every id that occurs in a link; `component` is the
    smallest id that can be reached. Alternates large-star and small-star steps,
    which only take minima per node, so no task ever holds the neighbours of a node.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = written(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not now[0] or now == before:
            break
        before = now
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where(b > a).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where(a != b)
        edges = written(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(a.alias("id"), b.alias("component")).unionByName(
        edges.select(b.alias("id"), b.alias("component")).distinct()
    )
