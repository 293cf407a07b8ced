"""Evaluation of the stored models on the test matrix in the ``holdout_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.tokens import feature_position
from riskframe.jobs import evaluation
from riskframe.operators import holdout, requests
from riskframe.operators.baselines import monitored_features, collect_feature_positions
from riskframe.operators.encoding import FEATURES, stress_vector
from riskframe.operators.frames import head_rows
from riskframe.policy import (
    LABEL_COL,
    PENDING,
    PROBABILITY_COL,
    STRESS_FACTOR,
    STRESSED_FEATURES,
)
from riskframe.runtime import workspace
from riskframe.sources.baseline import feature_names, read_stored_baseline
from riskframe.sources.lake import Lake
from riskframe.sources.matrices import write_matrix_csv
from riskframe.sources.models import load_stored_model
from riskframe.sources.registry import Registry
from riskframe.sources.tables import read_table


def holdout_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid holdout lines into ``target`` and ``features``."""
    return holdout.parse_valid_lines(_read_holdout_lines(spark, data_dir))


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, recall and precision for each stored model and write its JSON report."""
    trees = read_table(spark, data_dir, "model_trees")
    return evaluation.evaluate_stored(
        _read_holdout_lines(spark, data_dir), trees, workspace(spark, "evaluation")
    )


def register_passing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unregistered models that pass the quality gate to a copy of the registry, and return the copy."""
    lake = Lake(workspace(spark, "registration"))
    registry = Registry(spark, lake.registry)
    registry.adopt(read_table(spark, data_dir, "model_packages"))
    passing_models = evaluation.register_passing(
        _read_holdout_lines(spark, data_dir),
        read_table(spark, data_dir, "model_trees"),
        lake.root,
    )
    return (
        registry.packages()
        .join(passing_models.select("model_name", "auc"), "model_name", "left")
        .select(
            "model_version",
            "model_name",
            "approval_status",
            F.col("auc").isNotNull().alias("is_new"),
            "auc",
        )
    )


def holdout_head(spark: SparkSession, data_dir: str, num_rows: int = 15) -> DataFrame:
    """Score the first ``num_rows`` valid holdout rows with the approved model as a pre-release smoke test."""
    head_df = head_rows(
        holdout_matrix(spark, data_dir).drop("line"), num_rows, "line_id"
    )
    probability = load_stored_model(spark, data_dir).probability(F.col(FEATURES))
    return head_df.select(
        "row_no",
        "line_id",
        F.col(LABEL_COL).alias("label"),
        probability.alias(PROBABILITY_COL),
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows and defaults by risk level under the approved and pending models."""
    approved = load_stored_model(spark, data_dir)
    pending = load_stored_model(spark, data_dir, PENDING)
    return holdout.compare_champion_challenger(
        holdout_matrix(spark, data_dir), approved.ensemble, pending.ensemble
    )


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the approved model degrades when each monitored feature is masked as missing."""
    monitored_df = monitored_features(read_stored_baseline(spark, data_dir)).select(
        "feature_pos", "feature"
    )
    ensemble = load_stored_model(spark, data_dir).ensemble
    ablation_df = holdout.compute_feature_ablation(
        holdout_matrix(spark, data_dir),
        ensemble,
        collect_feature_positions(monitored_df),
    )
    return monitored_df.join(ablation_df, "feature_pos")


def boosting_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approved model's holdout AUC and log loss every ten boosting rounds to detect overfitting."""
    return holdout.compute_learning_curve(
        holdout_matrix(spark, data_dir), load_stored_model(spark, data_dir).ensemble
    )


def build_scoring_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each holdout row as a request payload for each serving route."""
    payloads = requests.build_payloads(holdout_matrix(spark, data_dir))
    return payloads.select(
        "line_id", F.col(LABEL_COL).alias("label"), "csv_payload", "json_payload"
    )


def route_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the approved model's prediction for each holdout row matches across both routes' payload formats."""
    return requests.route_parity(
        holdout_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )


def stress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdout matrix with income and credit amount scaled up, and return the original and stressed values."""
    names = feature_names(read_stored_baseline(spark, data_dir))
    matrix = holdout_matrix(spark, data_dir)
    stressed_matrix = matrix.withColumn(FEATURES, stress_vector(F.col(FEATURES), names))
    write_matrix_csv(stressed_matrix, len(names), workspace(spark, "stressed-matrix"))

    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(feature_position(names, name)).alias("feature_pos"),
        )
        for name in STRESSED_FEATURES
    )
    return (
        matrix.select("line_id", FEATURES, F.inline(F.array(*feature_structs)))
        .withColumn("original_value", F.get(FEATURES, F.col("feature_pos")))
        .withColumn("stressed_value", F.col("original_value") * STRESS_FACTOR)
        .drop(FEATURES)
    )


def _read_holdout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_lines", spread=True)
