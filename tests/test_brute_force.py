"""Jobs without a SQL statement, checked against NumPy/pandas brute force.

The brute force starts from tables whose own SQL tests pass (vector store,
edges, engagement), searches every vector for every query and ranks in plain
Python.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from convorec.plans import engagement, ingest, recommend, sql_statements as sql, reports, search
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request):
    folder = os.path.join(data_dir(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    con = duck_for(folder)
    store = con.sql(sql.WRITE_MESSAGE_VECTORS).df().sort_values("seq").reset_index(drop=True)
    mat = np.vstack([np.asarray(v, dtype=np.float32).astype(np.float64) for v in store["embedding"]])
    edges = con.sql(sql.ENGAGED_WITH_EDGES).df()
    by_user = {u: list(zip(g["campaign_id"], g["weight"])) for u, g in edges.groupby("user_id")}
    eng = dict(con.sql(sql.CAMPAIGN_ENGAGEMENT).fetchall())
    return {"folder": folder, "con": con, "store": store, "mat": mat, "edges": by_user, "eng": eng}


def brute_recs(ctx, qvec, k, popularity):
    sims = ctx["mat"] @ qvec
    seqs = ctx["store"]["seq"].to_numpy()
    order = np.lexsort((seqs, -sims))[: 3 * k]
    users = ctx["store"]["user_id"].to_numpy()[order]
    neigh = []
    for u in users:
        if u not in neigh:
            neigh.append(u)
    neigh = neigh[:k]
    weights = {}
    for n in neigh:
        for c, w in ctx["edges"].get(n, []):
            weights[c] = weights.get(c, 0) + w
    scored = [(popularity.get(c, 0) + w, w, c) for c, w in weights.items()]
    scored.sort(key=lambda t: (-t[0], -t[1], t[2]))
    return [(c, w, p) for p, w, c in scored[:k]], neigh


def _spark_lists(df, key="user_id"):
    out = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append(r)
    return out


def test_mean_vector_recommendations(spark, ctx):
    means = {}
    for u, g in ctx["store"].groupby("user_id"):
        m = np.mean(np.vstack([np.asarray(v, dtype=np.float64) for v in g["embedding"]]), axis=0)
        n = np.linalg.norm(m)
        means[u] = (m / n) if n >= 1e-6 else np.zeros_like(m)
    got_means = {r["user_id"]: r for r in search.user_mean_embeddings(spark, ctx["folder"]).collect()}
    assert set(got_means) == set(means)
    for u, m in means.items():
        assert np.allclose(np.asarray(got_means[u]["embedding"], dtype=np.float64), m, atol=1e-6)
    got = _spark_lists(recommend.recommend_from_mean_vectors(spark, ctx["folder"]))
    for u, r in got.items():
        q = np.asarray(got_means[u]["embedding"], dtype=np.float32).astype(np.float64)
        want, _ = brute_recs(ctx, q, 5, ctx["eng"])
        assert [(x["campaign_id"], x["graph_weight"]) for x in r] == [(c, w) for c, w, _ in want], u


def test_recency_recommendations(spark, ctx):
    decay = dict(ctx["con"].sql(
        f"SELECT campaign_id, decayed_engagement FROM ({sql.RECENCY_DECAY_SCORES})").fetchall())
    latest = {r["user_id"]: np.asarray(r["embedding"], dtype=np.float32).astype(np.float64)
              for r in search.latest_message_vectors(spark, ctx["folder"]).collect()}
    got = _spark_lists(recommend.recommend_with_recency(spark, ctx["folder"]))
    assert set(got) <= set(latest)
    for u, r in got.items():
        want, _ = brute_recs(ctx, latest[u], 5, decay)
        assert [x["campaign_id"] for x in r] == [c for c, _, _ in want], u
        for x, (c, w, p) in zip(r, want):
            assert math.isclose(x["total_score"], p, rel_tol=1e-12)


def test_requests_use_their_own_list_length(spark, ctx):
    requests = ctx["con"].sql("SELECT request_id, user_id, top_k FROM response_log WHERE top_k >= 1").df()
    latest = {r["user_id"]: np.asarray(r["embedding"], dtype=np.float32).astype(np.float64)
              for r in search.latest_message_vectors(spark, ctx["folder"]).collect()}
    got = _spark_lists(recommend.recommend_for_requests(spark, ctx["folder"]), key="request_id")
    for row in requests.itertuples(index=False):
        if row.user_id not in latest:
            assert row.request_id not in got
            continue
        want, _ = brute_recs(ctx, latest[row.user_id], int(row.top_k), ctx["eng"])
        have = got.get(row.request_id, [])
        assert [(x["campaign_id"], x["total_score"]) for x in have] == [(c, p) for c, _, p in want], row.request_id


def test_payload_lists_match_rows(spark, ctx):
    recs = _spark_lists(recommend.recommend_campaigns(spark, ctx["folder"]))
    neigh = {}
    for r in search.similar_users(spark, ctx["folder"]).orderBy("user_id", "neighbor_rank").collect():
        neigh.setdefault(r["user_id"], []).append(r["neighbor_id"])
    for r in recommend.recommendation_payload(spark, ctx["folder"]).collect():
        assert [x["campaign_id"] for x in r["recommendations"]] == [x["campaign_id"] for x in recs.get(r["user_id"], [])]
        assert list(r["similar_user_ids"]) == neigh.get(r["user_id"], [])


def test_latency_percentiles_within_rank_error(spark, ctx):
    df = ctx["con"].sql("""SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, cache_hit, total_ms
                           FROM response_log WHERE total_ms IS NOT NULL AND NOT isnan(total_ms)""").df()
    got = reports.latency_percentiles(spark, ctx["folder"]).toPandas()
    for r in got.itertuples(index=False):
        vals = np.sort(df[(df.day == pd.Timestamp(r.day)) & (df.cache_hit == r.cache_hit)]["total_ms"].to_numpy())
        assert len(vals) == r.requests
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert hi >= lo, "the percentile must be one of the group's values"
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert distance <= 0.01 * len(vals)


def test_reach_within_five_percent(spark, ctx):
    exact = dict(ctx["con"].sql(f"""WITH {sql.INTERACTIONS_CTE}
        SELECT campaign_id, count(DISTINCT user_id) FROM interactions GROUP BY 1""").fetchall())
    for r in engagement.campaign_reach_approx(spark, ctx["folder"]).collect():
        assert abs(r["approx_users"] - exact[r["campaign_id"]]) <= round(0.05 * exact[r["campaign_id"]])
        assert r["approx_users"] <= r["interactions"]


def test_encoder_reads_only_the_message_text(spark, ctx):
    rows = ingest.embed_messages(spark, ctx["folder"]).collect()
    texts = dict(ctx["con"].sql(f"WITH {sql.INTERACTIONS_CTE} SELECT seq, message FROM interactions").fetchall())
    by_text = {}
    for r in rows:
        v = np.asarray(r["embedding"], dtype=np.float64)
        assert len(v) == 64
        n = np.linalg.norm(v)
        assert abs(n - 1) < 1e-5 or n == 0
        assert r["anomaly"] == (n < 1e-6)
        by_text.setdefault(texts[r["seq"]], []).append(v)
    for vs in by_text.values():
        assert all(np.array_equal(vs[0], v) for v in vs)
    prof = ingest.embed_profile_queries(spark, ctx["folder"]).collect()
    assert all(r["text"] == "user profile for " + r["user_id"] for r in prof)
    assert len({r["user_id"] for r in prof}) == len(prof)
