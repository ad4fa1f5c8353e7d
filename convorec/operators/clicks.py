"""How likely users are to click a campaign that they are shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHOWING = ["request_id", "campaign_id"]
FEATURES = ["rank", "engagement_score", "graph_weight", "cache_hit"]
# Predicted chances stay this far from 0 and 1.
MARGIN = 1e-6


def showings(responses: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per response and campaign that it listed and the user saw: whether it was clicked, and the features.

    A campaign listed twice counts at its best rank. Counts and ranks enter as logarithms.
    """
    listed = responses.select("request_id", F.col("cache_hit").cast("double").alias("cache_hit"), F.inline("recommendations"))
    size = lambda name: F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("double")).alias(name)
    best = listed.groupBy(*SHOWING).agg(F.min(F.struct(
        size("rank"), size("engagement_score"), size("graph_weight"), F.coalesce("cache_hit", F.lit(0.0)).alias("cache_hit"))).alias("best"))
    did = lambda action: F.coalesce(F.bool_or(F.lower("action") == action), F.lit(False))
    seen = feedback.groupBy(*SHOWING).agg(did("impression").alias("seen"), did("click").alias("clicked")).filter("seen")
    return best.join(seen, SHOWING).select(*SHOWING, "clicked", "best.*")


def click_probabilities(past: DataFrame, shown: DataFrame) -> DataFrame:
    """Chance of a click for every row of `shown`, by logistic regression on the `past` showings.

    The weights tell how much rank, popularity and similarity count for users. Where all or none
    of the past showings were clicked, every row gets their smoothed click rate.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    n, clicks = past.agg(F.count("*"), F.count_if("clicked")).first()
    if 0 < clicks < n:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(regParam=1e-4).fit(assemble.transform(past).select("features", F.col("clicked").cast("double").alias("label")))
        shown = model.transform(assemble.transform(shown))
        chance = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - MARGIN)), F.lit(MARGIN))
    else:
        chance = F.lit((clicks + 1) / (n + 2))
    return shown.select(*SHOWING, "clicked", chance.alias("click_probability"))
