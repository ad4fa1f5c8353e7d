"""Physical plans: no Python in validation or scoring, no cartesian products, pruned scans."""

import os

from pyspark.sql import functions as F

from convorec.operators import cells, vectors
from convorec.plans import ingest
from convorec.plans.common import Inputs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_dir(), "sf0.01")


def test_validation_stays_in_the_jvm_and_prunes_columns(spark):
    plan = _plan(ingest.validate_messages(spark, _folder()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("channel" not in line and "lineage_id" not in line for line in scan)


def test_cell_search_is_an_equi_join(spark):
    inp = Inputs(spark, _folder())
    centroids = cells.train_cells(inp.vector_store, nlist=8)
    assigned = cells.assign_cells(inp.vector_store, centroids).select("seq", "user_id", "embedding", "cell")
    q = vectors.latest_message_vectors(inp.vector_store).select(F.col("user_id").alias("qid"), "embedding")
    plan = _plan(cells.cell_top_k(q, assigned, centroids, 15, nprobe=2))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
