"""Evaluate stored models on the test matrix, where each line is a text vector of the label followed by the features.

Each comparison parses the matrix once and computes all its scores in a single call per batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.decisions import log_loss, predicted_class, sigmoid
from riskframe.functions.tokens import INVALID_VALUE, has_bad_token, payload_to_vector
from riskframe.operators.encoding import FEATURES
from riskframe.operators.ensembles import Ensemble, margins
from riskframe.operators.frames import with_columns_evaluated_once
from riskframe.operators.metrics import SCORE_COL, classification_metrics
from riskframe.operators.scoring import aggregate_risk_migration
from riskframe.policy import LABEL_COL, REQUEST_WIDTH
from riskframe.runtime import create_local_table, to_local_table


def parse_matrix(lines_df: DataFrame, num_features: int = REQUEST_WIDTH) -> DataFrame:
    """Parse each ``line`` into ``target`` and ``features`` columns, which are null for invalid lines.

    A valid line has a label of 0 or 1, exactly ``num_features`` features and no invalid tokens.
    """
    tokens = F.col("tokens")
    is_valid = (
        tokens[0].isin(0.0, 1.0)
        & (F.size(tokens) == num_features + 1)
        & ~has_bad_token(tokens)
    )
    parsed_df = with_columns_evaluated_once(
        lines_df, tokens=payload_to_vector(F.col("line"), INVALID_VALUE)
    )
    return parsed_df.select(
        *lines_df.columns,
        F.when(is_valid, tokens[0].try_cast("int")).alias(LABEL_COL),
        F.when(is_valid, F.slice(tokens, 2, num_features)).alias(FEATURES),
    )


def parse_valid_lines(
    lines_df: DataFrame, num_features: int = REQUEST_WIDTH
) -> DataFrame:
    """Parse the lines with ``parse_matrix`` and drop the invalid ones."""
    return parse_matrix(lines_df, num_features).filter(F.col(LABEL_COL).isNotNull())


def evaluate_models(matrix_df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Compute each named model's metrics and skipped line count on the output of ``parse_matrix``."""
    skipped_sums = {"skipped_count": F.col(LABEL_COL).isNull().cast("int")}
    metrics_df = _compute_variant_metrics(
        matrix_df, "model_name string", models, skipped_sums
    )
    return metrics_df.select(
        "model_name", "row_count", "skipped_count", "auc", "recall", "precision"
    )


def compute_learning_curve(
    holdout_df: DataFrame, ensemble: Ensemble, interval: int = 10
) -> DataFrame:
    """Compute AUC, log loss and the high-risk count every ``interval`` boosting rounds and after the final round."""
    num_trees = len(ensemble.trees)
    staged_models = {
        rounds: ensemble.first(rounds)
        for rounds in (*range(interval, num_trees, interval), num_trees)
    }
    loss = log_loss(F.col("margin") * (2 * F.col(LABEL_COL) - 1))
    return _compute_variant_metrics(
        holdout_df, "rounds int", staged_models, {"loss": loss}
    ).select(
        "rounds",
        "auc",
        F.try_divide("loss", "row_count").alias("log_loss"),
        (F.col("true_positives") + F.col("false_positives")).alias("high_count"),
    )


def compute_feature_ablation(
    holdout_df: DataFrame, ensemble: Ensemble, positions: Sequence[int]
) -> DataFrame:
    """Measure how the model's AUC and predictions change when the feature at each position is missing."""
    variants = {None: ensemble} | {
        position: ensemble.without(position) for position in positions
    }
    score = F.col(SCORE_COL)
    baseline_score = sigmoid(F.col("first_margin"))
    deltas = {
        "abs_change": F.abs(score - baseline_score),
        "level_changes": F.abs(
            predicted_class(score) - predicted_class(baseline_score)
        ),
    }
    metrics_df = _compute_variant_metrics(
        holdout_df, "feature_pos int", variants, deltas
    )
    is_baseline = F.col("feature_pos").isNull()
    return metrics_df.filter(~is_baseline).select(
        "feature_pos",
        F.lit(metrics_df.filter(is_baseline).first().auc)
        .cast("double")
        .alias("auc_full"),
        F.col("auc").alias("auc_without"),
        F.try_divide("abs_change", "row_count").alias("mean_abs_change"),
        "level_changes",
    )


def compare_champion_challenger(
    holdout_df: DataFrame, champion: Ensemble, challenger: Ensemble
) -> DataFrame:
    """Count rows and defaults for each pair of champion and challenger risk levels."""
    margins_df = holdout_df.select(
        LABEL_COL, margins(F.col(FEATURES), [champion, challenger]).alias("margins")
    )
    scored_df = margins_df.withColumns(
        {
            "approved": sigmoid(F.col("margins")[0]),
            "pending": sigmoid(F.col("margins")[1]),
        }
    )
    counts = F.count("*").alias("row_count"), F.count_if(F.col(LABEL_COL) == 1).alias(
        "default_count"
    )
    return aggregate_risk_migration(scored_df, "approved", "pending", *counts)


def _compute_variant_metrics(
    matrix_df: DataFrame, key_ddl: str, variants: Mapping, sums: Mapping
) -> DataFrame:
    """Return an in-memory table of ``classification_metrics`` with one row per variant, even for empty input.

    ``key_ddl`` is the name and type of the variant key column. Expressions in ``sums`` may reference a row's
    ``margin`` and ``probability`` for the current variant, and its ``first_margin`` for the first variant.
    """
    scored_df = (
        matrix_df.select(
            LABEL_COL,
            margins(F.col(FEATURES), list(variants.values())).alias("margins"),
        )
        .withColumn("first_margin", F.get("margins", 0))
        .select(
            LABEL_COL,
            "first_margin",
            F.posexplode(_coalesce_to_null_array("margins", len(variants))).alias(
                "variant", "margin"
            ),
        )
        .withColumn(SCORE_COL, sigmoid(F.col("margin")))
    )
    variant_keys_df = create_local_table(
        matrix_df.sparkSession, enumerate(variants), f"variant int, {key_ddl}"
    )
    metrics_df = classification_metrics(scored_df, ["variant"], sums=sums)
    fill_cols = [name for name in metrics_df.columns if name != "auc"]
    return to_local_table(
        variant_keys_df.join(metrics_df, "variant", "left").fillna(0, fill_cols),
        "model variants",
    )


def _coalesce_to_null_array(array_col: str, length: int) -> Column:
    return F.coalesce(array_col, F.array_repeat(F.lit(None).cast("double"), length))
