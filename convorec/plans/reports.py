"""Run, response and feedback reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convorec.operators import responses, runs
from convorec.sources import tables


def _ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_ledger(tables.run_log(spark, source_dir))


def run_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each ingest run."""
    return _ledger(spark, source_dir)


def run_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, accepted rows and rejected rows over the whole ledger."""
    return runs.run_kpis(_ledger(spark, source_dir))


def recent_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most recently started runs."""
    return runs.recent_runs(_ledger(spark, source_dir))


def run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Throughput drops and reject spikes against the five previous finished runs."""
    return runs.run_health(_ledger(spark, source_dir))


def stage_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage timings of cache-miss responses."""
    return responses.stage_latency(tables.response_log(spark, source_dir))


def recommendation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export table of served responses."""
    return responses.recommendation_report(tables.response_log(spark, source_dir))


def latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily response-time percentiles by cache hit."""
    return responses.latency_percentiles(tables.response_log(spark, source_dir))


def cache_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of requests served from stored results."""
    return responses.cache_hit_rate(tables.response_log(spark, source_dir))


def campaign_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-through rate per campaign."""
    return responses.campaign_ctr(tables.campaign_feedback(spark, source_dir))


def ctr_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-through rate by the rank a campaign was shown at."""
    return responses.ctr_by_rank(tables.campaign_feedback(spark, source_dir), tables.response_log(spark, source_dir))
