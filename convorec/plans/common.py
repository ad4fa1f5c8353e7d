"""Intermediate DataFrames shared by the jobs of one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from convorec.operators import engagement, interactions, validate, vectors
from convorec.sources import tables
from convorec.sources.store import TableStore


class Inputs:
    """Lazily built DataFrames over the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def store(self) -> TableStore:
        return TableStore.for_source(self.spark, self.source_dir)

    @cached_property
    def inbound(self) -> DataFrame:
        return tables.inbound_messages(self.spark, self.source_dir)

    @cached_property
    def accepted(self) -> DataFrame:
        """Distinct accepted arrivals with their raw columns."""
        return validate.accepted_arrivals(self.inbound)

    @cached_property
    def interactions(self) -> DataFrame:
        """Cleaned accepted arrivals, one row per seq."""
        return interactions.clean_interactions(self.accepted)

    @cached_property
    def pair_stats(self) -> DataFrame:
        return engagement.pair_stats(self.interactions)

    @cached_property
    def summary(self) -> DataFrame:
        return engagement.summary_from_stats(self.pair_stats)

    @cached_property
    def edges(self) -> DataFrame:
        return engagement.edges_from_stats(self.pair_stats)

    @cached_property
    def engagement(self) -> DataFrame:
        """Campaign popularity from the pair aggregate, reusing its shuffle."""
        return engagement.engagement_from_stats(self.pair_stats)

    @cached_property
    def latest_arrival(self):
        """Largest received_at over all arrivals, accepted or not (a scalar subquery)."""
        from pyspark.sql import functions as F

        return self.inbound.agg(F.max("received_at")).scalar()

    @cached_property
    def raw_vectors(self) -> DataFrame:
        return tables.message_vectors(self.spark, self.source_dir)

    @cached_property
    def vector_store(self) -> DataFrame:
        """Usable unit vectors, checkpointed to the shared folder.

        The search reads this table once per block pair, so its lineage
        (validation join, dedup) is cut here and its row count is known.
        """
        from convorec.sources.store import shared_folder

        shared_folder(self.spark)
        usable = vectors.usable_vectors(self.raw_vectors, self.accepted)
        return usable.checkpoint(eager=True)

    @cached_property
    def vector_count(self) -> int:
        return self.vector_store.count()
