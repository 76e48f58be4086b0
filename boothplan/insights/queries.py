"""Supplementary analytics queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from boothplan.insights import estimates
from boothplan.insights.attainment import attainment
from boothplan.insights.forecast import forecast, assign_peer_groups
from boothplan.insights.patterns import cluster_traffic_profiles
from boothplan.models.chain import ModelChain
from boothplan.models.traffic import flag_statistics


def target_attainment(spark: SparkSession, source: str) -> DataFrame:
    """Report how often past results met the standard and challenge targets, per period, office and month."""
    chain = ModelChain(spark, source).keep("daily_results", "deciles", "index_books")
    return attainment(
        chain.daily_results, chain.flag_targets, chain.index_books, chain.calendar
    )


def approx_result_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the raw results per period and date flag, as a sanity check before an exact build."""
    chain = ModelChain(spark, source)
    return estimates.estimate_result_percentiles(
        chain.actuals, chain.calendar, chain.periods
    )


def approx_traffic_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate traffic deciles with a small rank error, for when ranking all facilities is too expensive."""
    return estimates.estimate_traffic_deciles(
        ModelChain(spark, source).traffic_averages
    )


def approx_event_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of facilities and facility days with events, per office and month, with totals."""
    return estimates.estimate_event_coverage(ModelChain(spark, source).actuals)


def forecast_daily_results(spark: SparkSession, source: str) -> DataFrame:
    """Return actual and predicted results from 2026 onward, using earlier results as training data."""
    chain = ModelChain(spark, source)
    return forecast(
        chain.daily_results, assign_peer_groups(chain.facilities, chain.traffic_totals)
    )


def traffic_pattern_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group facilities into four clusters by their traffic distribution across date flags."""
    return cluster_traffic_profiles(flag_statistics(ModelChain(spark, source).sensors))
