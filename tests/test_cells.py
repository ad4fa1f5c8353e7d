"""Cosine cells obey the partition laws, and probing every cell is exact search."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from convorec.operators import cells, vectors
from convorec.operators.search import exact_top_k
from convorec.plans import search
from convorec.plans.common import Inputs
from tests.conftest import data_dir
from tests.helpers import VECTOR_SCHEMA, arrival, source_folder, ts


@pytest.fixture(scope="module")
def folder():
    path = os.path.join(data_dir(), "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 not present")
    return path


def test_cluster_laws(spark, folder):
    rows = search.cluster_vectors(spark, folder).collect()
    store = {r["seq"]: np.asarray(r["embedding"], dtype=np.float64) for r in Inputs(spark, folder).vector_store.collect()}
    assert {r["seq"] for r in rows} == set(store)
    cents = {}
    for r in rows:
        cents.setdefault(r["cell"], np.asarray(r["centroid"], dtype=np.float64))
        assert np.allclose(cents[r["cell"]], np.asarray(r["centroid"], dtype=np.float64))
    n_distinct = len({tuple(v) for v in store.values()})
    assert sorted(cents) == list(range(min(128, n_distinct)))
    cm = np.vstack([cents[c] / np.linalg.norm(cents[c]) for c in sorted(cents)])
    members = {}
    for r in rows:
        v = store[r["seq"]]
        sims = cm @ (v / np.linalg.norm(v))
        best = sims.max()
        assert sims[r["cell"]] >= best - 1e-9
        members.setdefault(r["cell"], []).append(v)
    for c, vs in members.items():
        m = np.mean(vs, axis=0)
        m /= np.linalg.norm(m)
        assert float(m @ cm[c]) >= 1 - 1e-3


def test_probing_all_cells_equals_exact(spark, folder):
    inp = Inputs(spark, folder)
    centroids = cells.train_cells(inp.vector_store, nlist=16)
    assigned = cells.assign_cells(inp.vector_store, centroids).select("seq", "user_id", "embedding", "cell")
    q = vectors.latest_message_vectors(inp.vector_store).select(F.col("user_id").alias("qid"), "embedding")
    approx = cells.cell_top_k(q, assigned, centroids, 15, nprobe=16).toPandas()
    exact = exact_top_k(q, inp.vector_store, 15).toPandas()
    m = exact.merge(approx, on=["qid", "hit_rank"], suffixes=("_e", "_a"))
    assert len(m) == len(exact) == len(approx)
    assert (abs(m["similarity_e"] - m["similarity_a"]) <= 1e-12).all()


def test_recall_reported_with_parameters(spark, folder):
    row = search.vector_search_recall(spark, folder).collect()[0]
    assert row["nlist"] == 128 and row["nprobe"] == 16 and row["k"] == 15
    assert 0.0 < row["recall_at_k"] <= 1.0
    assert row["queries"] > 0


def test_slowly_settling_cells_are_returned(spark):
    angle = np.linspace(0, 3, 4000)
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angle)]
    store = spark.createDataFrame(rows, "seq bigint, embedding array<float>").coalesce(1).cache()
    centroids = cells.train_cells(store, nlist=12, dim=2).astype(np.float64)
    points = np.array([v for _, v in rows])
    cell = (points @ centroids.T).argmax(axis=1)
    assert sorted(set(cell)) == list(range(12))
    for c in range(12):
        mean = points[cell == c].sum(axis=0)
        assert mean @ centroids[c] >= (1 - 1e-6) * np.linalg.norm(mean)


def test_stored_cells_are_reused_until_the_vectors_change(spark, monkeypatch):
    rng = np.random.default_rng(6)
    made = rng.normal(size=(300, 64))
    arrivals = [arrival(i, user_id=f"u{i % 40}") for i in range(300)]
    vector = lambda i: (i, f"u{i % 40}", f"m{i}", f"l{i}", made[i].tolist(), ts("2026-01-02T00:00:00"))
    folder = source_folder(spark, arrivals, {"message_vectors": ([vector(i) for i in range(250)], VECTOR_SCHEMA)})
    first = search.cell_centroids(Inputs(spark, folder), 8)
    train, starts = cells.train_cells, []

    def watched(*args, **kwargs):
        starts.append(kwargs["start"])
        return train(*args, **kwargs)

    monkeypatch.setattr(cells, "train_cells", watched)
    assert (search.cell_centroids(Inputs(spark, folder), 8) == first).all() and not starts
    more = spark.createDataFrame([vector(i) for i in range(250, 300)], VECTOR_SCHEMA)
    more.write.mode("append").parquet(os.path.join(folder, "message_vectors.parquet"))
    changed = search.cell_centroids(Inputs(spark, folder), 8)
    assert len(starts) == 1 and (starts[0] == first).all() and not (changed == first).all()
