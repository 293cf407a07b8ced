"""Binary classification metrics per group, from rows with a ``target`` of 0 or 1 and a ``probability``.

Exact metrics first count the rows per distinct score, which removes skew from tied scores, and then
range-partition those counts, so no single task has to process all of a model's scores.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import safe_ratio, total
from riskframe.operators.frames import coalesce_for_sketching
from riskframe.operators.joins import join_lookup
from riskframe.operators.running_totals import (
    SLICE_COL,
    add_running_totals,
    slice_by_range,
)
from riskframe.policy import (
    APPLICANT_KEY,
    DECISION_THRESHOLD,
    LABEL_COL,
    MIN_AUC,
    PENDING,
    TARGET_RECALL_PERCENT,
)
from riskframe.runtime import materialize

SCORE_COL = "probability"
_SKETCH_POINTS = 500


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a score in [0, 1]."""
    return scored_df.filter(
        F.col(LABEL_COL).isin(0, 1) & F.col(SCORE_COL).between(0, 1)
    )


def count_by_score(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``positives``, ``negatives`` and any additional ``sums`` per group and distinct score."""
    return scored_df.groupBy(*group_cols, SCORE_COL).agg(
        F.count_if(F.col(LABEL_COL) == 1).alias("positives"),
        F.count_if(F.col(LABEL_COL) == 0).alias("negatives"),
        *(F.sum(value).alias(name) for name, value in (sums or {}).items()),
    )


def classification_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row counts, the confusion matrix, exact ``auc``, ``recall`` and ``precision`` in one pass.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half; it is null unless both classes are present. ``sums`` are aggregated in the same pass.
    """
    sums = sums or {}
    sliced_df = slice_by_range(
        count_by_score(scored_df, group_cols, sums), group_cols, SCORE_COL
    )
    is_flagged = F.col(SCORE_COL) >= threshold
    slice_totals_df = (
        sliced_df.withColumn("wins", _concordant_pairs([*group_cols, SLICE_COL]))
        .groupBy(*group_cols, SLICE_COL)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("wins", "positives", "negatives", *sums)
            ),
            total(F.when(is_flagged, F.col("positives"))).alias("true_positives"),
            total(F.when(is_flagged, F.col("negatives"))).alias("false_positives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    preceding_negatives = (
        F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy(SLICE_COL))
        - negatives
    )
    sum_cols = (
        "wins",
        "positives",
        "negatives",
        "true_positives",
        "false_positives",
        *sums,
    )
    return (
        slice_totals_df.withColumn(
            "wins", F.col("wins") + positives.cast("double") * preceding_negatives
        )
        .groupBy(*group_cols)
        .agg(*(total(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            (positives + negatives).alias("row_count"),
            positives.alias("default_count"),
            true_positives,
            false_positives,
            (positives - true_positives).alias("false_negatives"),
            (negatives - false_positives).alias("true_negatives"),
            F.try_divide("wins", positives.cast("double") * negatives).alias("auc"),
            safe_ratio(true_positives, positives).alias("recall"),
            safe_ratio(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            *sums,
        )
    )


def segment_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    applications_df: DataFrame,
    flags: Sequence[str],
) -> DataFrame:
    """Compute metrics for each value of each application flag. Scores with no matching application are dropped."""
    joined_df = join_lookup(
        scored_df,
        materialize(applications_df.select(APPLICANT_KEY, *flags)),
        [APPLICANT_KEY],
        "inner",
    )
    segment_cols = [*group_cols, "flag_name", "flag_value"]
    unpivoted_df = joined_df.unpivot(
        [*group_cols, LABEL_COL, SCORE_COL], list(flags), "flag_name", "flag_value"
    )
    metric_cols = ("row_count", "default_count", "auc", "recall", "precision")
    return classification_metrics(unpivoted_df, segment_cols).select(
        *segment_cols, *metric_cols
    )


def approximate_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate the AUC to within 0.005 in one scan that shuffles only two quantile sketches per group and task.

    Each class is represented by 500 evenly spaced quantiles. The bound is based on rank error, so it does
    not depend on the score distribution.
    """
    levels = F.expr(
        f"array({', '.join(f'{(step + 0.5) / _SKETCH_POINTS}D' for step in range(_SKETCH_POINTS))})"
    )
    sketches_df = (
        coalesce_for_sketching(scored_df)
        .groupBy(*group_cols, LABEL_COL)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(SCORE_COL, levels, 4 * _SKETCH_POINTS).alias("points"),
        )
    )
    quantiles_df = sketches_df.select(
        *group_cols,
        LABEL_COL,
        "rows",
        F.posexplode("points").alias("point_no", SCORE_COL),
    )
    class_sizes = {
        name: F.when(
            (F.col(LABEL_COL) == label) & (F.col("point_no") == 0), F.col("rows")
        )
        for name, label in (("positive_count", 1), ("negative_count", 0))
    }
    return (
        count_by_score(quantiles_df, group_cols, class_sizes)
        .withColumn("wins", _concordant_pairs(group_cols))
        .groupBy(*group_cols)
        .agg(
            *(total(name).alias(name) for name in class_sizes),
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "approx_auc"
            ),
        )
    )


def auc_with_standard_error(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``auc`` and its ``standard_error`` following DeLong et al. (1988), without resampling.

    A row's placement value is the fraction of the other class that it is ranked correctly against. The AUC
    is the mean placement of either class, and its variance is the sum of the variances of the two means.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    placements = {
        "positives": 1
        - F.try_divide(F.col("negatives_through") - negatives / 2, "negatives_total"),
        "negatives": F.try_divide(
            F.col("positives_through") - positives / 2, "positives_total"
        ),
    }

    def moment(count_col: str, power: int) -> Column:
        return F.try_divide(
            F.sum(F.col(count_col) * placements[count_col] ** power), F.sum(count_col)
        )

    variance = sum(
        F.try_divide(F.abs(moment(name, 2) - moment(name, 1) ** 2), F.sum(name) - 1)
        for name in placements
    )
    return (
        _cumulative_counts_by_score(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            moment("positives", 1).alias("auc"),
            F.sqrt(variance).alias("standard_error"),
        )
    )


def apply_quality_gate(metrics_df: DataFrame, min_auc: float = MIN_AUC) -> DataFrame:
    """Keep the models whose unrounded ``auc`` is at least ``min_auc`` and mark them as pending manual approval."""
    return metrics_df.filter(F.col("auc") >= min_auc).withColumn(
        "approval_status", F.lit(PENDING)
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    true_positives = F.col("positives_through")
    false_positives = F.col("negatives_through")
    return _cumulative_counts_by_score(scored_df, group_cols).select(
        *group_cols,
        F.col(SCORE_COL).alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        safe_ratio(true_positives, "positives_total").alias("recall"),
        safe_ratio(false_positives, "negatives_total").alias("false_positive_rate"),
        safe_ratio(true_positives, true_positives + false_positives).alias("precision"),
    )


def threshold_for_recall(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    recall_pct: int = TARGET_RECALL_PERCENT,
) -> DataFrame:
    """Find the highest threshold with at least ``recall_pct`` percent recall. Groups with no defaults are omitted."""
    true_positives = F.col("positives_through")
    scaled_target = F.col("positives_total") * recall_pct
    flagged_count = true_positives + F.col("negatives_through")
    crosses_target = (F.col("positives_before") * 100 < scaled_target) & (
        true_positives * 100 >= scaled_target
    )
    return (
        _cumulative_counts_by_score(scored_df, group_cols)
        .filter(crosses_target)
        .select(
            *group_cols,
            F.col(SCORE_COL).alias("threshold"),
            flagged_count.alias("flagged_count"),
            safe_ratio(true_positives, "positives_total").alias("recall"),
            safe_ratio(true_positives, flagged_count).alias("precision"),
        )
    )


def score_deciles(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build the gains table. Decile 1 has the highest risk, and tied scores share a decile."""
    row_count = F.col("positives") + F.col("negatives")
    decile = F.expr(
        "1 + 10 * (positives_before + negatives_before) div (positives_total + negatives_total)"
    )
    return (
        _cumulative_counts_by_score(scored_df, group_cols)
        .groupBy(*group_cols, decile.cast("int").alias("decile"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("positives").alias("default_count"),
            (F.sum(row_count * F.col(SCORE_COL)) / F.sum(row_count)).alias(
                "mean_probability"
            ),
            (F.sum("positives") / F.sum(row_count)).alias("default_rate"),
            safe_ratio(F.max("positives_through"), F.max("positives_total")).alias(
                "cumulative_recall"
            ),
        )
    )


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count flagged rows and missed defaults at each whole-percent threshold from 0 to 100."""
    # In floating point, 0.29 * 100 is just below 29, so round first and compare that threshold with the score.
    nearest_pct = F.floor(F.col(SCORE_COL) * 100 + 0.5)
    bucket_pct = F.when(nearest_pct / 100 <= F.col(SCORE_COL), nearest_pct).otherwise(
        nearest_pct - 1
    )
    bucket_counts_df = count_by_score(
        scored_df.withColumn(SCORE_COL, bucket_pct), group_cols
    )

    is_flagged = F.col(SCORE_COL) >= F.col("threshold_pct")
    true_positives = total(F.when(is_flagged, F.col("positives")))
    flagged_count = true_positives + total(F.when(is_flagged, F.col("negatives")))
    return (
        bucket_counts_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            flagged_count.alias("flagged_count"),
            (F.sum("positives") - true_positives).alias("missed_defaults"),
            safe_ratio(true_positives, F.sum("positives")).alias("recall"),
            safe_ratio(true_positives, flagged_count).alias("precision"),
        )
    )


def _concordant_pairs(partition_cols: Sequence[str]) -> Column:
    """Count concordant pairs per score in a window partition, ties counting half. A double avoids 64-bit overflow."""
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*partition_cols).orderBy(SCORE_COL)
    )
    return F.col("positives") * (cumulative_negatives - F.col("negatives") / 2)


def _cumulative_counts_by_score(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    order = F.desc(SCORE_COL)
    return add_running_totals(
        slice_by_range(count_by_score(scored_df, group_cols), group_cols, order),
        group_cols,
        order,
        ["positives", "negatives"],
    )
