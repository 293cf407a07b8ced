"""Plans that run the serving routes on the ``scoring_requests`` table. Requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs import serving
from riskframe.operators import requests
from riskframe.operators.drift import drift_report
from riskframe.runtime import workspace
from riskframe.sources.baseline import read_stored_baseline
from riskframe.sources.captures import read_captures
from riskframe.sources.lake import Lake
from riskframe.sources.models import load_stored_model
from riskframe.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's token count and rejection reason, if any."""
    validated_df = requests.validate_requests(_read_requests(spark, data_dir))
    return validated_df.select(
        "request_id", "route", "reject_reason", "token_count"
    ).distinct()


def score_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved model's prediction or the rejection reason for each JSON request."""
    return serving.serve_api(
        _read_requests(spark, data_dir),
        load_stored_model(spark, data_dir),
        workspace(spark, "api"),
    )


def score_endpoint_with_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid CSV requests, write them to a capture log, and read the log back."""
    lake = Lake(workspace(spark, "endpoint"))
    serving.serve_endpoint(
        _read_requests(spark, data_dir), load_stored_model(spark, data_dir), lake.root
    )
    captures = read_captures(spark, lake.captures)
    return captures.select(
        "event_id",
        "inference_time",
        "input_data",
        F.col("logged_probability").alias("probability"),
    )


def served_traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the CSV requests, then check the captured inputs for drift against the baseline."""
    report = drift_report(
        score_endpoint_with_capture(spark, data_dir),
        read_stored_baseline(spark, data_dir),
    )
    return report.select(
        "feature_pos", "feature", "value_count", "current_mean", "z_score", "drifted"
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests", spread=True)
