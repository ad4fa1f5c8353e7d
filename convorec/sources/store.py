"""Append-only table store for the tables the jobs write.

Parquet has no MERGE, so every write lands in a new commit folder
`<table>/commit=<id>/...` and nothing is ever deleted. Readers resolve the
current rows from the commit listing:

* snapshot tables: the rows of the greatest commit;
* keyed tables (for example interactions keyed by run_id): per key value,
  the rows of the greatest commit that holds that key. A commit that replaces the
  whole table says so with a marker folder, and hides all commits before it.
  So does a compaction, whose rows lie in few files that each hold many keys.

A rerun of a run therefore replaces that run's rows without duplicating them,
a failed write never becomes visible (Spark only publishes a commit folder's
files after its job succeeds), and old commits remain for audit until an
operator compacts them.

The store lives in a shared folder: `convorec.store.dir` if set, else a folder
under the session's `spark.checkpoint.dir`, so every executor sees it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT = "commit"
# Folder in a commit of a keyed table that replaces all rows; Spark ignores its name.
REPLACES_ALL = "_replaces_all"
# Folder with the compacted rows of a keyed table, and the marker of a commit that refers to it.
COMPACTED = "_compacted"
ROWS_PER_FILE = 1_000_000
# Version of the table and stream-checkpoint layout. Raising it starts new
# tables and checkpoints instead of resuming ones written in an older layout.
LAYOUT_VERSION = 5
_LAST_COMMIT = {"id": 0}
# Schema of each table written by this process, so that a table whose only
# writes were empty still reads back as an empty, typed DataFrame.
_WRITTEN_SCHEMAS: dict[str, StructType] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a fresh temporary folder, since there every task runs on the
    driver host.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if folder:
        return folder.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="convorec-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


# Salt values per partition folder when adaptive execution is off: a folder's
# rows are spread over at most this many tasks and files.
WRITE_SALT = 4


def _cluster_for_write(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows of a partition folder into few files without one task per folder.

    With adaptive execution the rebalance hint splits a skewed (hot) key over
    several tasks and merges small ones. Micro-batches of stateful streams run
    without it, so a salted repartition takes its place. A micro-batch has one batch id, so rows
    keyed by it alone stay where they are and all tasks write.
    """
    if keys == ["batch_id"]:
        return df
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") == "true":
        return df.hint("rebalance", *keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(WRITE_SALT))
    return df.repartition(*[F.col(k) for k in keys], salt)


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def next_commit_id() -> int:
    """A commit id greater than every earlier one issued by this process."""
    cid = max(time.time_ns() // 1000, _LAST_COMMIT["id"] + 1)
    _LAST_COMMIT["id"] = cid
    return cid


class TableStore:
    """Written tables of one source folder, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        base = spark.conf.get("convorec.store.dir", None) or (shared_folder(spark) + "/convorec-store")
        return cls(spark, f"{base.rstrip('/')}/v{LAYOUT_VERSION}/{_digest(source_dir.rstrip('/') if '://' in source_dir else os.path.abspath(source_dir))}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_streams/{name}"

    # -- writing -----------------------------------------------------------
    def write(self, df: DataFrame, table: str, key: str | None = None, sort_within: list[str] | None = None,
              extra_partitions: list[str] | None = None, commit_id: int | None = None,
              key_in_data: bool = False, replaces_all: bool = False) -> int:
        """Append df as one new commit; returns the commit id.

        With `key`, the commit replaces only the key values it holds. The key
        is a partition folder, unless `key_in_data` keeps it as a plain column:
        for keys with many small values (one per landing file), where a folder
        per value would mean many tiny files. With `replaces_all`, a commit keyed by
        folders also removes the key values that it does not hold.
        """
        cid = commit_id if commit_id is not None else next_commit_id()
        _WRITTEN_SCHEMAS[self.path(table)] = df.schema
        folder_key = key if (key and not key_in_data) else None
        parts = [COMMIT] + ([folder_key] if folder_key else []) + list(extra_partitions or [])
        out = df.withColumn(COMMIT, F.lit(cid).cast("bigint"))
        if len(parts) == 1:
            # Written as one folder, even an empty result gets a file with its
            # schema and replaces the snapshot before it.
            rows = df.sortWithinPartitions(*sort_within) if sort_within else df
            rows.write.mode("append").parquet(f"{self.path(table)}/{COMMIT}={cid}")
            return cid
        if len(parts) > 1 and not sort_within:
            out = _cluster_for_write(out, parts[1:])
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        out.write.mode("append").partitionBy(*parts).parquet(self.path(table))
        if replaces_all:
            self.make_folder(f"{table}/{COMMIT}={cid}/{REPLACES_ALL}")
        return cid

    def _has(self, name: str) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)

    def make_folder(self, name: str) -> None:
        """Create a folder below the root, in one step for anyone who looks for it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(folder)

    def compact(self, table: str, key: str, order: str) -> tuple[int, int, int]:
        """Rewrite the current rows of a table keyed by folders into few files.

        Readers see the old files until all new ones are written, then only the new
        ones. Files are cut by ranges of (key, order). A key written later replaces its
        compacted rows. Returns the number of rows and of files read before and after.
        """
        rows = self.read(table, key=key)
        before = len(rows.inputFiles())
        # Opening many small files takes longer than reading them, so each is opened once.
        rows = rows.persist()
        try:
            count = rows.count()
            if before > 1:
                files = max(1, min(before - 1, -(-count // ROWS_PER_FILE)))
                cid = next_commit_id()
                rows.repartitionByRange(files, key, order).write.parquet(f"{self.path(table)}/{COMPACTED}/{COMMIT}={cid}")
                self.make_folder(f"{table}/{COMMIT}={cid}/{COMPACTED}")
        finally:
            rows.unpersist()
        return count, before, len(self.read(table, key=key).inputFiles())

    # -- reading -----------------------------------------------------------
    def _fs_list(self, path: str) -> list[str] | None:
        """Names of the sub-folders of path via the Hadoop file system, or None if unavailable."""
        try:
            jvm = self.spark._jvm
            conf = self.spark._jsc.hadoopConfiguration()
            p = jvm.org.apache.hadoop.fs.Path(path)
            fs = p.getFileSystem(conf)
            if not fs.exists(p):
                return []
            return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
        except Exception:
            return None

    def folders(self, name: str) -> list[str]:
        """Names of the folders below `name`; none if it does not exist."""
        return self._fs_list(self.path(name)) or []

    def exists(self, table: str) -> bool:
        names = self._fs_list(self.path(table))
        if names is not None:
            return any(n.startswith(f"{COMMIT}=") for n in names)
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except Exception:
            return False

    def _reader(self, table: str, schema: StructType | str | None):
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(schema)
        return reader

    def _raw(self, table: str, schema: StructType | str | None) -> DataFrame:
        return self._reader(table, schema).parquet(self.path(table))

    def _current_paths(self, table: str, key: str | None) -> list[str] | None:
        """Folders holding the current rows, resolved from folder names alone."""
        root = self.path(table)
        commits = self._fs_list(root)
        if commits is None:
            return None
        ids = sorted(int(n.split("=", 1)[1]) for n in commits if n.startswith(f"{COMMIT}="))
        if not ids:
            return []
        if not key:
            return [f"{root}/{COMMIT}={ids[-1]}"]
        visible: list[int] = []
        for cid in reversed(ids):
            if self._has(f"{table}/{COMMIT}={cid}/{COMPACTED}"):
                break
            visible.append(cid)
            if self._has(f"{table}/{COMMIT}={cid}/{REPLACES_ALL}"):
                break
        else:
            # With a single commit every key is current, however many there are.
            if len(visible) == 1:
                return [f"{root}/{COMMIT}={visible[0]}"]
        latest: dict[str, int] = {}
        for cid in reversed(visible):
            names = self._fs_list(f"{root}/{COMMIT}={cid}") or []
            latest.update((name, cid) for name in names if name.startswith(f"{key}="))
        return [f"{root}/{COMMIT}={cid}/{name}" for name, cid in sorted(latest.items())]

    def _compacted(self, table: str) -> str | None:
        """Folder of the latest compaction, unless a later commit has replaced the whole table."""
        if COMPACTED not in self.folders(table):
            return None
        for name in sorted((n for n in self.folders(table) if n.startswith(f"{COMMIT}=")), reverse=True):
            inside = self.folders(f"{table}/{name}")
            if COMPACTED in inside:
                return f"{self.path(table)}/{COMPACTED}/{name}"
            if REPLACES_ALL in inside:
                return None
        return None

    def read_commit(self, table: str, commit_id: int, schema: StructType | str | None = None) -> DataFrame:
        """The rows written by one commit."""
        return self._reader(table, schema).parquet(f"{self.path(table)}/{COMMIT}={commit_id}").drop(COMMIT)

    def read(self, table: str, schema: StructType | str | None = None, key: str | None = None,
             empty_schema: StructType | str | None = None, key_in_data: bool = False) -> DataFrame:
        """Current rows of a table; an absent table reads as empty with `empty_schema`."""
        if not self.exists(table):
            empty_schema = empty_schema or _WRITTEN_SCHEMAS.get(self.path(table))
            if empty_schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], empty_schema)
        if key and key_in_data:
            df = self._raw(table, schema)
            # One row per (key, commit): a narrow two-column scan, then a join
            # that adaptive execution plans from its measured size.
            current = df.select(key, COMMIT).distinct().groupBy(key).agg(F.max(COMMIT).alias(COMMIT))
            return df.join(current, [key, COMMIT], "left_semi").drop(COMMIT)
        paths = self._current_paths(table, key)
        compacted = self._compacted(table) if key else None
        if compacted is not None:
            rows = self.spark.read.parquet(compacted) if schema is None else self.spark.read.schema(schema).parquet(compacted)
            if not paths:
                return rows
            later = self._reader(table, schema).parquet(*paths).drop(COMMIT)
            return rows.join(later.select(key).distinct(), key, "left_anti").select(*later.columns).unionByName(later)
        if paths:
            return self._reader(table, schema).parquet(*paths).drop(COMMIT)
        known = schema or empty_schema or _WRITTEN_SCHEMAS.get(self.path(table))
        if paths is not None and known is not None:
            return self.spark.createDataFrame([], known)
        df = self._raw(table, schema)
        group = [key] if key else []
        current = df.select(*group, COMMIT).distinct()
        if key:
            current = current.groupBy(key).agg(F.max(COMMIT).alias(COMMIT))
        else:
            current = current.agg(F.max(COMMIT).alias(COMMIT))
        rows = df.join(current, group + [COMMIT], "left_semi")
        return rows.drop(COMMIT)

    def commits(self, table: str) -> list[int]:
        if not self.exists(table):
            return []
        return sorted(r[0] for r in self._raw(table, None).select(COMMIT).distinct().collect())
