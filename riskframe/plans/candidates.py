"""Evaluation of external models from their holdout scores in the ``candidate_scores`` table.

Only rows with a known label and a score in [0, 1] are included.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.operators.calibration import calibrate
from riskframe.operators.history import MISSING_FLAGS, add_missing_flags
from riskframe.plans.layers import read_raw_tables
from riskframe.policy import MIN_AUC
from riskframe.sources.tables import read_table

_GROUP_COLUMNS = ["candidate"]


def candidate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, exact AUC, recall and precision."""
    return metrics.classification_metrics(
        _read_valid_scores(spark, data_dir), _GROUP_COLUMNS
    ).drop("row_count", "default_count")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's AUC to within 0.005 in a single scan."""
    return metrics.approximate_auc(_read_valid_scores(spark, data_dir), _GROUP_COLUMNS)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that pass the quality gate and are eligible for approval, ranked by descending AUC."""
    passed_df = metrics.apply_quality_gate(
        metrics.classification_metrics(
            _read_valid_scores(spark, data_dir), _GROUP_COLUMNS
        )
    )
    # An unpartitioned window is safe here: there is only one row per model.
    rank = F.row_number().over(Window.orderBy(F.desc("auc"), "candidate"))
    return passed_df.select(
        "candidate", "row_count", "auc", "approval_status", rank.alias("auc_rank")
    )


def auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's AUC, its standard error and whether it passes the quality gate at 95% confidence."""
    lower_bound = F.col("auc") - NormalDist().inv_cdf(0.95) * F.col("standard_error")
    auc_df = metrics.auc_with_standard_error(
        _read_valid_scores(spark, data_dir), _GROUP_COLUMNS
    )
    return auc_df.withColumn(
        "clears_gate", F.coalesce(lower_bound >= MIN_AUC, F.lit(False))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC and precision-recall curves."""
    return metrics.roc_curve(_read_valid_scores(spark, data_dir), _GROUP_COLUMNS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep thresholds in 1% steps to show the trade-off between missed defaults and manual review volume."""
    return metrics.threshold_sweep(_read_valid_scores(spark, data_dir), _GROUP_COLUMNS)


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's highest threshold with at least 67% recall."""
    return metrics.threshold_for_recall(
        _read_valid_scores(spark, data_dir), _GROUP_COLUMNS
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per candidate and score decile."""
    return metrics.score_deciles(_read_valid_scores(spark, data_dir), _GROUP_COLUMNS)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate on applicants with and without credit history or external scores."""
    flags_df = add_missing_flags(*read_raw_tables(spark, data_dir))
    return metrics.segment_metrics(
        _read_valid_scores(spark, data_dir), _GROUP_COLUMNS, flags_df, MISSING_FLAGS
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration that maps each candidate's scores to default probabilities."""
    return calibrate(_read_valid_scores(spark, data_dir), "candidate")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "candidate_scores"))
