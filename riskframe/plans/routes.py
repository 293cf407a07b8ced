"""A/B comparison of the two serving routes, based on the ``ab_calls`` table."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import routes
from riskframe.sources.tables import read_table


def ab_compare_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's first prediction and latency per trial, and whether the predictions match."""
    return routes.pair_predictions(_read_calls(spark, data_dir))


def ab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trials with matching predictions and compare the routes' mean latencies."""
    return routes.summarize_ab_trials(ab_compare_routes(spark, data_dir))


def route_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction matches, failed calls and latency by hour to show when the routes diverged."""
    return routes.compute_route_health(_read_calls(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency per route and day."""
    return routes.compute_latency_percentiles(_read_calls(spark, data_dir))


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_calls", spread=True)
