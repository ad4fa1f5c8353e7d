"""The users most like a campaign's own who don't engage with it yet."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.functions.vectors import EMPTY_NORM, l2_norm

# Most campaigns and users of a task, which holds all distances between them.
CAMPAIGN_BLOCK_ROWS = 8192
USER_BLOCK_ROWS = 65536


def block_counts(n_campaigns: int, n_users: int, parallelism: int) -> tuple[int, int]:
    """Block counts that bound task memory and give at least `parallelism` tasks."""
    bu = max(1, math.ceil(n_users / USER_BLOCK_ROWS))
    bc = max(1, math.ceil(n_campaigns / CAMPAIGN_BLOCK_ROWS))
    while bc * bu < parallelism and (bu * 2 <= max(1, n_users // 1024) or bc * 2 <= max(1, n_campaigns // 256)):
        if bu * 2 <= max(1, n_users // 1024):
            bu *= 2
        else:
            bc *= 2
    return bc, bu


def campaign_profiles(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """campaign_id and unit mean of its users' profiles (user_id, embedding); without a direction, no row."""
    mean = edges.select("user_id", "campaign_id").join(profiles, "user_id").groupBy("campaign_id").agg(
        vector_to_array(Summarizer.mean(array_to_vector("embedding"))).alias("mean"))
    norm = l2_norm(F.col("mean"))
    return mean.where(norm >= EMPTY_NORM).select("campaign_id", F.transform("mean", lambda x: x / norm).alias("embedding"))


def nearest_outsiders(campaigns: pd.DataFrame, users: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k users nearest to each campaign among those whose `engaged` list lacks it."""
    if not len(campaigns) or not len(users):
        return pd.DataFrame({"campaign_id": [], "user_id": [], "distance": np.zeros(0)})
    users = users.sort_values("user_id")
    distance = 1 - np.stack(campaigns["embedding"]) @ np.stack(users["embedding"]).astype(np.float64).T
    row = {name: i for i, name in enumerate(campaigns["campaign_id"])}
    for column, engaged in enumerate(users["engaged"]):
        distance[[row[c] for c in engaged if c in row], column] = np.inf
    best = np.argsort(distance, axis=1, kind="stable")[:, :k]
    kept = np.take_along_axis(distance, best, axis=1)
    campaign, place = np.nonzero(np.isfinite(kept))
    return pd.DataFrame({"campaign_id": campaigns["campaign_id"].to_numpy()[campaign],
                         "user_id": users["user_id"].to_numpy()[best[campaign, place]], "distance": kept[campaign, place]})


def campaign_audience(profiles: DataFrame, edges: DataFrame, k: int = 100) -> DataFrame:
    """campaign_id, audience_rank, user_id and distance of the k nearest users without an edge to the campaign.

    Every user carries the campaigns they engage with into the search, which leaves them out
    there; so k users are found however many of the nearest ones are taken. Campaigns and
    users are compared block by block.
    """
    engaged = edges.groupBy("user_id").agg(F.collect_set("campaign_id").alias("engaged"))
    users = profiles.join(engaged, "user_id", "left").withColumn("engaged", F.coalesce("engaged", F.array().cast("array<string>")))
    campaigns = campaign_profiles(profiles, edges)
    blocks, others = block_counts(campaigns.count(), profiles.count(), profiles.sparkSession.sparkContext.defaultParallelism)

    def placed(df: DataFrame, name: str, key: str, own: int, other: str, rest: int) -> DataFrame:
        return (df.withColumn(name, F.pmod(F.xxhash64(key), F.lit(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(rest - 1)))).groupBy("cb", "ub"))

    near = placed(campaigns, "cb", "campaign_id", blocks, "ub", others).cogroup(
        placed(users, "ub", "user_id", others, "cb", blocks)).applyInPandas(
        lambda c, u: nearest_outsiders(c, u, k), "campaign_id string, user_id string, distance double")
    order = Window.partitionBy("campaign_id").orderBy("distance", "user_id")
    ranked = near.withColumn("audience_rank", F.row_number().over(order).cast("int")).where(F.col("audience_rank") <= k)
    return ranked.select("campaign_id", "audience_rank", "user_id", "distance")
