"""The user / campaign / intent graph as vertex and edge DataFrames."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Campaign-intent edges copied to every task at once, and pairs of users and campaigns that one task counts.
BLOCK_EDGES = 1_000_000
PAIRS_PER_TASK = 2_000_000


def graph_vertices(interactions: DataFrame) -> DataFrame:
    """One (kind, id) row per distinct user, campaign and intent."""
    kinds = interactions.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
                F.struct(F.lit("campaign").alias("kind"), F.col("campaign_id").alias("id")),
                F.struct(F.lit("intent").alias("kind"), F.col("intent").alias("id")),
            )
        ).alias("v")
    )
    return kinds.select("v.kind", "v.id").distinct()


def targets_edges(interactions: DataFrame) -> DataFrame:
    """Distinct Campaign -> Intent edges."""
    return interactions.select("campaign_id", "intent").distinct()


def expressed_edges(interactions: DataFrame) -> DataFrame:
    """Distinct User -> Intent edges."""
    return interactions.select("user_id", "intent").distinct()


def neighbor_campaigns(neighbors: DataFrame, edges: DataFrame, query_key: str = "user_id") -> DataFrame:
    """Campaigns of each query's neighbours with the summed edge weight.

    neighbors: (query_key, neighbor_id); edges: (user_id, campaign_id, weight).
    The join is keyed on the neighbour, so adaptive execution splits a hot
    neighbour's partition if one user is everybody's neighbour.
    """
    e = edges.select(F.col("user_id").alias("neighbor_id"), "campaign_id", "weight")
    joined = neighbors.select(query_key, "neighbor_id").join(e, "neighbor_id", "inner")
    return joined.groupBy(query_key, "campaign_id").agg(
        F.sum("weight").alias("graph_weight"), F.count("*").alias("neighbours")
    )


def intent_two_hop(expressed: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs (user, campaign) that share intents, with the number shared.

    Nearly every user meets nearly every campaign, so pairs are many more than
    edges and are never shuffled. The users are dealt over tasks, as many as keep a task's
    pairs few. Each task joins its users with blocks of campaigns that are
    small enough to be copied to all tasks, and counts the pairs where they are.
    """
    blocks, campaigns = targets.agg(F.ceil(F.count("*") / BLOCK_EDGES), F.count_distinct("campaign_id")).first()
    users = expressed.agg(F.count_distinct("user_id")).first()[0]
    tasks = max(expressed.sparkSession.sparkContext.defaultParallelism, math.ceil(users * campaigns / PAIRS_PER_TASK))
    dealt = expressed.repartition(tasks, "user_id")
    block = F.pmod(F.xxhash64("campaign_id"), F.lit(max(1, blocks)))
    counts = [
        dealt.join(F.broadcast(targets.where(block == i)), "intent").groupBy("user_id", "campaign_id")
        .agg(F.count("*").alias("shared_intents"))
        for i in range(max(1, blocks))
    ]
    return reduce(DataFrame.unionByName, counts)


def missing_relationships(accepted: DataFrame, store: DataFrame, flags: DataFrame) -> DataFrame:
    """Users with accepted arrivals but no usable vector, with their flagged vector count."""
    arr = accepted.select("seq", "user_id")
    flagged = arr.join(flags.filter(F.col("anomaly")).select("seq"), "seq", "left_semi").select(
        "user_id", "seq"
    )
    users = arr.groupBy("user_id").agg(F.count("*").alias("arrivals"))
    with_vec = store.select("user_id").distinct()
    missing = users.join(with_vec, "user_id", "left_anti")
    fl = flagged.groupBy("user_id").agg(F.count("*").alias("flagged_vectors"))
    return missing.join(fl, "user_id", "left").select(
        "user_id", "arrivals", F.coalesce("flagged_vectors", F.lit(0)).cast("bigint").alias("flagged_vectors")
    )
