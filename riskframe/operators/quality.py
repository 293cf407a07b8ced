"""Data quality for captured inputs: feature profiling and validation against the stored constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.baselines import (
    is_fractional,
    is_monitored,
    monitored_features,
    collect_feature_positions,
    value_statistics,
)
from riskframe.operators.captures import explode_feature_values
from riskframe.operators.frames import coalesce_for_sketching

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 1_000


def profile_features(captures_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute token counts and summary statistics for every baseline feature across all captures."""
    value_count = F.count("value")
    bad_count = F.count_if("is_bad")
    counts = {
        "value_count": value_count,
        "missing_count": F.count("*") - value_count - bad_count,
        "bad_count": bad_count,
    }
    stats_df = (
        explode_feature_values(captures_df, collect_feature_positions(baseline_df))
        .groupBy("feature_pos")
        .agg(
            *(count.alias(name) for name, count in counts.items()), *value_statistics()
        )
    )
    features_df = baseline_df.select(
        "feature_pos", "feature", "inferred_type", is_monitored().alias("is_monitored")
    )
    return features_df.join(stats_df, "feature_pos", "left").fillna(0, list(counts))


def compute_feature_quantiles(
    captures_df: DataFrame, baseline_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute approximate p5, p50 and p95 per group and monitored feature, omitting those with no numeric values."""
    monitored_df = monitored_features(baseline_df)
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        explode_feature_values(
            coalesce_for_sketching(captures_df),
            collect_feature_positions(monitored_df),
            group_cols,
        )
        .groupBy(*group_cols, "feature_pos")
        .agg(
            F.count("value").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
        .filter(F.col("value_count") > 0)
        .join(F.broadcast(monitored_df), "feature_pos")
        .select(*group_cols, "feature_pos", "feature", "value_count", *_QUANTILES)
    )


def check_constraints(
    captures_df: DataFrame, constraints_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run the ``completeness``, ``data_type`` and ``non_negative`` checks per group and numeric feature."""
    numeric_constraints_df = constraints_df.filter(
        F.col("inferred_type").isin("Integral", "Fractional")
    )
    counts_df = (
        explode_feature_values(
            captures_df, collect_feature_positions(numeric_constraints_df), group_cols
        )
        .groupBy(*group_cols, "feature_pos")
        .agg(
            F.count("*").alias("line_count"),
            F.count("value").alias("numbers"),
            F.count_if("is_bad").alias("bad"),
            F.count_if(is_fractional(F.col("value"))).alias("fractions"),
            F.count_if(F.col("value") < 0).alias("negatives"),
        )
    )

    def build_check(name: str, violation_count: Column, failed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            violation_count.alias("offending_count"),
            failed.eqNullSafe(True).alias("failed"),
        )

    line_count = F.col("line_count")
    value_count = F.col("numbers")
    negative_count = F.col("negatives")
    type_mismatch_count = F.col("bad") + F.when(
        F.col("inferred_type") == "Integral", F.col("fractions")
    ).otherwise(0)
    checks = F.array(
        build_check(
            "completeness",
            line_count - value_count,
            value_count / line_count < F.col("completeness"),
        ),
        build_check("data_type", type_mismatch_count, type_mismatch_count > 0),
        build_check(
            "non_negative",
            negative_count,
            F.col("is_non_negative") & (negative_count > 0),
        ),
    )
    joined_df = counts_df.join(F.broadcast(numeric_constraints_df), "feature_pos")
    return joined_df.select(
        *group_cols, "feature_pos", "feature", line_count, F.inline(checks)
    )


def filter_constraint_violations(
    checks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the failed checks from the output of ``check_constraints``."""
    return checks_df.filter("failed").select(
        *group_cols,
        "feature_pos",
        "check_name",
        "feature",
        "line_count",
        "offending_count",
    )
