"""Recommendation jobs: neighbours -> candidate campaigns -> blend -> top k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.operators import engagement as eng
from convorec.operators import graph, recommend, vectors
from convorec.plans.common import Inputs
from convorec.plans.search import OVERFETCH, TOP_K, user_hits

RECOMMENDATION_COLUMNS = ("user_id", "rank", "campaign_id", "engagement_score", "graph_weight", "total_score")


def candidates_for(inp: Inputs, queries: DataFrame, k: int = TOP_K):
    """Neighbours and candidate campaigns of (user_id, embedding) queries."""
    hits = user_hits(inp, queries, OVERFETCH * k)
    # Stored, so that jobs that read the neighbours twice search once.
    neighbours = recommend.similar_users(hits, k).checkpoint(eager=True)
    cands = graph.neighbor_campaigns(neighbours, inp.edges)
    return neighbours, cands


def ranked(inp: Inputs, queries: DataFrame, k: int = TOP_K, engagement: DataFrame | None = None,
           use_engagement: bool = True) -> DataFrame:
    _, cands = candidates_for(inp, queries, k)
    if use_engagement and engagement is None:
        engagement = inp.engagement
    scored = recommend.blend_scores(cands, engagement if use_engagement else None)
    return recommend.rank_campaigns(scored, k).select(*RECOMMENDATION_COLUMNS)


def recommend_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five campaigns per user; writes the recommendations table and returns it."""
    inp = Inputs(spark, source_dir)
    recs = ranked(inp, vectors.latest_message_vectors(inp.vector_store))
    inp.store.write(recs, "recommendations")
    return inp.store.read("recommendations").select(*RECOMMENDATION_COLUMNS)


def recommend_graph_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five on neighbours' edge weight alone, engagement taken as 0."""
    inp = Inputs(spark, source_dir)
    return ranked(inp, vectors.latest_message_vectors(inp.vector_store), use_engagement=False)


def recommend_from_mean_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five per user when the query is the user's mean message vector."""
    inp = Inputs(spark, source_dir)
    means = vectors.user_mean_embeddings(inp.vector_store)
    queries = means.filter(F.exists("embedding", lambda x: x != 0)).select("user_id", "embedding")
    return ranked(inp, queries)


def recommend_with_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five per user with popularity replaced by recency-decayed engagement."""
    inp = Inputs(spark, source_dir)
    _, cands = candidates_for(inp, vectors.latest_message_vectors(inp.vector_store))
    decay = eng.recency_decay_scores(inp.interactions, as_of=inp.latest_arrival).select(
        "campaign_id", "decayed_engagement")
    scored = cands.join(decay, "campaign_id", "left").withColumn(
        "decayed_engagement", F.coalesce("decayed_engagement", F.lit(0.0))
    ).withColumn("total_score", F.col("decayed_engagement") + F.col("graph_weight"))
    out = recommend.rank_campaigns(scored, TOP_K)
    return out.select("user_id", "rank", "campaign_id", "decayed_engagement", "graph_weight", "total_score")


def recommendation_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested response row per user with ranked campaigns and ordered neighbours."""
    inp = Inputs(spark, source_dir)
    users = vectors.latest_message_vectors(inp.vector_store)
    neighbours, cands = candidates_for(inp, users)
    recs = recommend.rank_campaigns(recommend.blend_scores(cands, inp.engagement), TOP_K)
    return recommend.recommendation_payload(users, recs, neighbours)


def recommendation_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: users who see it in their top five, and at rank one."""
    inp = Inputs(spark, source_dir)
    recs = ranked(inp, vectors.latest_message_vectors(inp.vector_store))
    agg = recs.groupBy("campaign_id").agg(
        F.count("*").alias("users"), F.count_if(F.col("rank") == 1).alias("top1_users"),
        F.max("engagement_score").alias("engagement_score"),
    )
    return agg


def recommend_for_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every logged request (top_k >= 1) with its own list length."""
    from convorec.sources import tables

    inp = Inputs(spark, source_dir)
    requests = tables.response_log(spark, source_dir).filter(F.col("top_k") >= 1).select(
        "request_id", "user_id", "top_k"
    )
    max_k = requests.agg(F.max("top_k")).first()[0]
    if max_k is None:
        return spark.createDataFrame(
            [], "request_id bigint, user_id string, rank int, campaign_id string, engagement_score bigint, "
                "graph_weight bigint, total_score bigint")
    latest = vectors.latest_message_vectors(inp.vector_store)
    # Each user is searched once, for the largest list any of their requests asked for.
    user_k = requests.groupBy("user_id").agg((F.max("top_k") * OVERFETCH).alias("k"))
    queries = latest.join(user_k, "user_id", "inner").select(F.col("user_id").alias("qid"), "embedding", "k")
    from convorec.operators.search import exact_top_k

    hits = exact_top_k(queries, inp.vector_store, OVERFETCH * int(max_k), n_vectors=inp.vector_count,
                       per_query_k=True).withColumnRenamed("qid", "user_id")
    per_req = requests.join(hits, "user_id", "inner").filter(F.col("hit_rank") <= OVERFETCH * F.col("top_k"))
    best = per_req.groupBy("request_id", "top_k", "hit_user_id").agg(F.min("hit_rank").alias("best"))
    from pyspark.sql import Window

    w = Window.partitionBy("request_id").orderBy("best")
    neighbours = best.withColumn("neighbor_rank", F.row_number().over(w)).filter(
        F.col("neighbor_rank") <= F.col("top_k")
    ).select("request_id", "top_k", F.col("hit_user_id").alias("neighbor_id"))
    cands = graph.neighbor_campaigns(neighbours, inp.edges, query_key="request_id")
    cands = cands.join(requests, "request_id", "inner")
    scored = recommend.blend_scores(cands, inp.engagement)
    out = recommend.rank_campaigns(scored, 0, query_key="request_id", k_col="top_k")
    return out.select("request_id", "user_id", "rank", "campaign_id", "engagement_score", "graph_weight",
                      "total_score")


def recommend_with_cell_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship with neighbours from cell-probing search (16 of 128 cells)."""
    from convorec.operators.cells import NLIST, NPROBE
    from convorec.plans.search import user_cell_hits

    inp = Inputs(spark, source_dir)
    queries = vectors.latest_message_vectors(inp.vector_store)
    hits = user_cell_hits(inp, queries, OVERFETCH * TOP_K, NLIST, NPROBE)
    neighbours = recommend.similar_users(hits, TOP_K)
    cands = graph.neighbor_campaigns(neighbours, inp.edges)
    scored = recommend.blend_scores(cands, inp.engagement)
    return recommend.rank_campaigns(scored, TOP_K).select(*RECOMMENDATION_COLUMNS)


def neighbour_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per served cache-miss response: how many of its neighbours the current search still returns.

    kept = served neighbours that are among the user's current similar users;
    overlap = kept / served. Users without a usable vector today keep none.
    """
    from convorec.sources import tables

    inp = Inputs(spark, source_dir)
    served = tables.response_log(spark, source_dir).filter(
        ~F.col("cache_hit") & (F.size("similar_user_ids") > 0)
    ).select("request_id", "user_id", "similar_user_ids")
    hits = user_hits(inp, vectors.latest_message_vectors(inp.vector_store), OVERFETCH * TOP_K)
    current = recommend.similar_users(hits, TOP_K).groupBy("user_id").agg(
        F.collect_set("neighbor_id").alias("current")
    )
    j = served.join(current, "user_id", "left")
    kept = F.size(F.array_intersect(F.array_distinct("similar_user_ids"), F.coalesce("current", F.array())))
    return j.select(
        "request_id", "user_id", F.size(F.array_distinct("similar_user_ids")).alias("served"),
        kept.alias("kept"),
        (kept / F.size(F.array_distinct("similar_user_ids"))).cast("double").alias("overlap"),
    )


def campaign_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: the 100 users most like its own who have no message about it yet."""
    from convorec.operators import audience

    inp = Inputs(spark, source_dir)
    means = vectors.user_mean_embeddings(inp.vector_store)
    profiles = means.filter(F.exists("embedding", lambda x: x != 0)).select("user_id", "embedding").checkpoint(eager=True)
    return audience.campaign_audience(profiles, inp.edges)


def recommend_for_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns and neighbours for every writing or asking user without a stored vector.

    Such a user is looked up by the text 'user profile for <user_id>' among all accepted
    messages, both encoded by the default encoder.
    """
    from convorec.operators import embed, search
    from convorec.sources import tables

    inp = Inputs(spark, source_dir)
    known = vectors.latest_message_vectors(inp.vector_store).select("user_id")
    users = inp.accepted.select("user_id").unionByName(tables.response_log(spark, source_dir).select("user_id")).distinct()
    users = users.join(known, "user_id", "left_anti").checkpoint(eager=True)
    encoded = inp.interactions.select("seq", "user_id", embed.embedding_column(F.col("message")).alias("embedding"))
    messages = vectors.with_vector_checks(encoded).where("NOT anomaly").select("seq", "user_id", F.col("unit").alias("embedding"))
    profile = F.concat(F.lit("user profile for "), F.col("user_id"))
    profiles = users.select("user_id", embed.embedding_column(profile).alias("embedding")).checkpoint(eager=True)
    # Short texts hash to few places, so many users share a vector. Each vector is searched once, in the name of one user.
    asked = profiles.groupBy("embedding").agg(F.min("user_id").alias("asker")).checkpoint(eager=True)
    queries = asked.select(F.col("asker").alias("qid"), "embedding")
    hits = search.exact_top_k(queries, messages.checkpoint(eager=True), OVERFETCH * TOP_K).withColumnRenamed("qid", "user_id")
    neighbours = recommend.similar_users(hits, TOP_K).checkpoint(eager=True)
    found = recommend.blend_scores(graph.neighbor_campaigns(neighbours, inp.edges), inp.engagement)
    answers = recommend.recommendation_payload(asked.select(F.col("asker").alias("user_id")),
                                               recommend.rank_campaigns(found, TOP_K), neighbours)
    answers = asked.join(answers.withColumnRenamed("user_id", "asker"), "asker")
    return profiles.join(answers, "embedding").select("user_id", "recommendations", "similar_user_ids")
