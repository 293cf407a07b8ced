"""Queries that detect drift between captured inputs and the stored baseline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import monitoring
from riskframe.operators import drift
from riskframe.operators.captures import parse_timestamped_captures
from riskframe.plans.captures import CHECK_TIME, capture_lines
from riskframe.plans.holdout import holdout_matrix
from riskframe.runtime import create_local_table, workspace
from riskframe.sources.baseline import feature_names, read_stored_baseline
from riskframe.sources.tables import read_table


def drift_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monitored feature's mean in the latest capture file with the baseline."""
    lines_df = read_table(spark, data_dir, "capture_lines")
    return drift.latest_report(lines_df, read_stored_baseline(spark, data_dir)).select(
        "feature_pos",
        "feature",
        "file_path",
        "value_count",
        "baseline_mean",
        "baseline_std_dev",
        "current_mean",
        "z_score",
        "drifted",
    )


def drift_verdict(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Run the scheduled drift check and return one row per violation, or a single status row if there are none."""
    lines_df = read_table(spark, data_dir, "capture_lines")
    result = monitoring.check_drift(
        lines_df,
        read_stored_baseline(spark, data_dir),
        as_of,
        workspace(spark, "verdict"),
    )
    rows = [
        (result.status, result.drift_detected, *violation)
        for violation in result.violations or [(None,) * 3]
    ]
    schema = "status string, drift_detected boolean, feature_pos int, feature string, z_score double"
    return create_local_table(spark, rows, schema)


def drift_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of drifted features and the maximum z-score per capture file."""
    return drift.drift_summary(
        capture_lines(spark, data_dir), read_stored_baseline(spark, data_dir)
    )


def daily_drift_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the midnight drift check to show which days would have triggered retraining."""
    return drift.midnight_verdicts(
        read_table(spark, data_dir, "capture_lines"),
        read_stored_baseline(spark, data_dir),
    )


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feature's consecutive drifted hours into episodes to distinguish sustained from transient drift."""
    captures_df = parse_timestamped_captures(capture_lines(spark, data_dir))
    return drift.drift_episodes(
        drift.drift_report(
            captures_df, read_stored_baseline(spark, data_dir), ["hour_start"]
        )
    )


def drift_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the drift detector: it should pass the unmodified test matrix and flag it with amounts scaled by 5."""
    baseline_df = read_stored_baseline(spark, data_dir)
    report_df = drift.drift_controls(
        holdout_matrix(spark, data_dir), baseline_df, feature_names(baseline_df)
    )
    return report_df.select(
        "scenario", "feature_pos", "feature", "current_mean", "z_score", "drifted"
    )


def indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily share with its baseline share, which the numeric mean check does not cover."""
    captures_df = parse_timestamped_captures(capture_lines(spark, data_dir))
    return drift.indicator_drift(
        captures_df, read_stored_baseline(spark, data_dir), ["capture_date"]
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's daily distribution with the test matrix to detect drift that leaves the mean unchanged."""
    captures_df = parse_timestamped_captures(capture_lines(spark, data_dir))
    baseline_df = read_stored_baseline(spark, data_dir)
    return drift.distribution_drift(
        captures_df, holdout_matrix(spark, data_dir), baseline_df, ["capture_date"]
    )
