"""Tables that are published together, run by run.

A batch writes its part of every table under one commit id, then a list of the runs it
holds, and at last a marker folder. Creating a folder is atomic, so readers see all tables
of a batch or none of them. A run that is stored again replaces its rows in all tables;
what a stopped batch has written stays invisible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.sources.store import COMMIT, TableStore, next_commit_id

RUNS = "runs"
PUBLISHED = "_published"


class JointTables:
    """A group of tables keyed by run_id, and snapshots that change with them."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name

    def begin(self) -> Batch:
        return Batch(self, next_commit_id())

    def published(self) -> list[int]:
        return sorted(int(n.split("=")[1]) for n in self.store.folders(f"{self.name}/{PUBLISHED}"))

    def _commits(self, table: str, published: list[int]) -> DataFrame | None:
        held = set(self.store.folders(f"{self.name}/{table}"))
        root = self.store.path(f"{self.name}/{table}")
        paths = [f"{root}/{COMMIT}={c}" for c in published if f"{COMMIT}={c}" in held]
        return self.store.spark.read.option("basePath", root).parquet(*paths) if paths else None

    def read(self, table: str, schema: str, listed_in: str = RUNS) -> DataFrame:
        """Current rows of all published runs; `schema` describes them and holds run_id.

        The current rows of a run are those of the last batch that lists it in `listed_in`.
        """
        published = self.published()
        rows, runs = self._commits(table, published), self._commits(listed_in, published)
        if rows is None:
            return self.store.spark.createDataFrame([], schema)
        current = runs.groupBy("run_id").agg(F.max(COMMIT).alias(COMMIT))
        return rows.join(current, ["run_id", COMMIT], "left_semi").drop(COMMIT)

    def snapshot(self, table: str) -> DataFrame | None:
        """The latest published state of a table that is replaced as a whole, or None."""
        for commit in reversed(self.published()):
            rows = self._commits(table, [commit])
            if rows is not None:
                return rows.drop(COMMIT)
        return None


class Batch:
    """The parts of all tables that one publication adds."""

    def __init__(self, tables: JointTables, commit: int):
        self.tables, self.commit = tables, commit

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a part of a table, not yet visible to readers, and return it as stored."""
        name = f"{self.tables.name}/{table}"
        self.tables.store.write(rows, name, commit_id=self.commit)
        return self.tables.store.read_commit(name, self.commit, rows.schema)

    def publish(self, runs: DataFrame) -> None:
        """Make the batch visible; `runs` has one row per run_id that it stores, even without rows elsewhere."""
        self.write(RUNS, runs)
        self.tables.store.make_folder(f"{self.tables.name}/{PUBLISHED}/{COMMIT}={self.commit}")
