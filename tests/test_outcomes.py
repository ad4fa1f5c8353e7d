"""Jobs that judge and extend recommendations, against SQL and brute force over the same tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from convorec.operators import search as exact_search
from convorec.operators.embed import HashingEncoder
from convorec.plans import engagement, ingest, recommend, search, sql_statements as sql
from tests.conftest import data_dir
from tests.helpers import VECTOR_SCHEMA, arrival, source_folder, ts

RESPONSE_SCHEMA = ("request_id bigint, user_id string, top_k int, requested_at timestamp, cache_hit boolean, recommendations "
                   "array<struct<campaign_id: string, engagement_score: bigint, graph_weight: bigint, rank: int>>, "
                   "similar_user_ids array<string>, latency_ms map<string, double>, total_ms double")


def test_new_users_get_the_campaigns_of_users_with_similar_texts(spark):
    path = os.path.join(data_dir(), "sf0.001")
    inter = ingest.write_interactions(spark, path).orderBy("seq").collect()
    encoder = HashingEncoder()
    messages = encoder.encode([r["message"] for r in inter]).astype(np.float32).astype(float)
    usable = np.linalg.norm(messages, axis=1) > 0.5
    popularity = Counter(r["campaign_id"] for r in inter)
    weights = defaultdict(Counter)
    for r in inter:
        weights[r["user_id"]][r["campaign_id"]] += 1
    known = {r["user_id"] for r in search.latest_message_vectors(spark, path).collect()}
    asking = {r["user_id"] for r in spark.read.parquet(f"{path}/response_log.parquet").select("user_id").collect()}
    rows = recommend.recommend_for_new_users(spark, path).collect()
    assert {r["user_id"] for r in rows} == (asking | set(weights)) - known and rows
    for row in rows:
        query = encoder.encode([f"user profile for {row['user_id']}"])[0]
        likeness = np.where(usable, np.round(messages @ query, 6), -9)
        nearest = np.lexsort((np.arange(len(inter)), -likeness))[:15]
        assert row["similar_user_ids"] == list(dict.fromkeys(inter[i]["user_id"] for i in nearest))[:5]
        graph_weight = sum((weights[u] for u in row["similar_user_ids"]), Counter())
        best = sorted(graph_weight, key=lambda c: (-graph_weight[c] - popularity[c], -graph_weight[c], c))[:5]
        assert [tuple(r) for r in row["recommendations"]] == [(c, popularity[c], graph_weight[c], i) for i, c in enumerate(best, 1)]


def test_new_users_with_equal_profile_vectors_are_searched_once(spark, monkeypatch):
    # Made-up users who asked but never wrote. Their ids differ in one word, which falls on one of 64 signed places.
    searched, exact_top_k = [], exact_search.exact_top_k

    def count_queries(queries, *rest, **options):
        searched.append(queries.count())
        return exact_top_k(queries, *rest, **options)

    monkeypatch.setattr(exact_search, "exact_top_k", count_queries)
    asked = [(i, f"new{i}", 5, ts("2026-03-01T00:00:00"), False, [], [], None, None) for i in range(400)]
    wrote = [arrival(i, f"w{i}", f"user w{i} for c{i % 3}", campaign_id=f"c{i % 3}") for i in range(20)]
    path = source_folder(spark, wrote, {"response_log": (asked, RESPONSE_SCHEMA), "message_vectors": ([], VECTOR_SCHEMA)})
    rows = {r["user_id"]: r for r in recommend.recommend_for_new_users(spark, path).collect()}
    assert len(rows) == 420 and all(r["recommendations"] and r["similar_user_ids"] for r in rows.values())
    assert searched[0] <= 128
