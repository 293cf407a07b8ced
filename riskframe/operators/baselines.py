"""Training data baselines used to monitor inference traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import population_stddev
from riskframe.operators.encoding import FeatureLayout, category_counts, max_features
from riskframe.operators.profiling import numeric_summary
from riskframe.runtime import collect_small, create_local_table, to_local_table


def value_statistics() -> list[Column]:
    """Return aggregates over ``value``: ``mean``, population ``std_dev``, ``min_value`` and ``max_value``."""
    return [
        F.avg("value").alias("mean"),
        population_stddev("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def is_fractional(value: Column) -> Column:
    """Return whether ``value`` has a fractional part."""
    return value != F.rint(value)


def is_monitored() -> Column:
    """Return whether a baseline feature has the non-null, nonzero standard deviation required for a z-score."""
    return F.coalesce(F.col("std_dev") != 0, F.lit(False))


def monitored_features(baseline: DataFrame) -> DataFrame:
    """Return the position, name, mean and standard deviation of each feature monitored for drift."""
    return baseline.filter(is_monitored()).select(
        "feature_pos",
        "feature",
        F.col("mean").alias("baseline_mean"),
        F.col("std_dev").alias("baseline_std_dev"),
    )


def collect_feature_positions(features: DataFrame) -> list[int]:
    """Collect the sorted feature positions. This also checks that ``features`` is small enough to broadcast."""
    rows = collect_small(
        features.select("feature_pos"),
        "baseline features",
        max_features(features.sparkSession),
    )
    return sorted(row.feature_pos for row in rows)


def baseline_statistics(gold: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return an in-memory table with the inferred type, counts and ``value_statistics`` of each feature.

    One-hot indicator statistics are derived from category counts to avoid materializing the zeros.
    """
    row_count = gold.count()
    features = create_local_table(
        gold.sparkSession,
        [
            (position, feature.name, *feature)
            for position, feature in enumerate(layout.features)
        ],
        "feature_pos int, feature string, column_name string, category string",
    )
    is_indicator = F.col("category").isNotNull()

    column_stats = numeric_summary(
        gold,
        [feature.column for feature in layout.features if feature.category is None],
        F.count("value").alias("num_present"),
        F.bool_or(is_fractional(F.col("value"))).alias("has_fraction"),
        *value_statistics(),
    )
    numeric_stats = features.filter(~is_indicator).join(column_stats, "column_name")

    categorical_cols = sorted(
        {feature.column for feature in layout.features if feature.category is not None}
    )
    counts = category_counts(
        gold.withColumns(
            {column: layout.category(column) for column in categorical_cols}
        ),
        categorical_cols,
    )
    frequency = F.try_divide(
        F.coalesce("application_count", F.lit(0)), F.lit(row_count)
    )
    indicator_stats = (
        features.filter(is_indicator)
        .join(counts, ["column_name", "category"], "left")
        .withColumns(
            {
                "num_present": F.lit(row_count),
                "mean": frequency,
                "std_dev": F.sqrt(frequency * (1 - frequency)),
                "min_value": F.floor(frequency).cast("double"),
                "max_value": F.ceil(frequency).cast("double"),
            }
        )
    )

    inferred_type = (
        F.when(F.col("num_present") == 0, "Unknown")
        .when(F.col("has_fraction"), "Fractional")
        .otherwise("Integral")
    )
    statistics = numeric_stats.unionByName(
        indicator_stats, allowMissingColumns=True
    ).select(
        "feature_pos",
        "feature",
        inferred_type.alias("inferred_type"),
        "num_present",
        (row_count - F.col("num_present")).alias("num_missing"),
        "mean",
        "std_dev",
        "min_value",
        "max_value",
    )
    return to_local_table(statistics, "baseline features", layout.width)


def baseline_constraints(statistics: DataFrame) -> DataFrame:
    """Derive type, completeness and non-negativity constraints for inference traffic from the training statistics."""
    return statistics.select(
        "feature_pos",
        "feature",
        "inferred_type",
        F.try_divide("num_present", F.col("num_present") + F.col("num_missing")).alias(
            "completeness"
        ),
        (F.col("min_value") >= 0).alias("is_non_negative"),
    )


def compare_categories(
    clean_df: DataFrame, indicators: DataFrame, columns: list[str]
) -> DataFrame:
    """Compare current categories with baseline ``indicators``, marking each ``matched``, ``unused`` or ``no_indicator``."""
    indicator_rows = collect_small(
        indicators, "baseline features", max_features(clean_df.sparkSession)
    )
    layout = FeatureLayout.from_names(
        [row.feature for row in indicator_rows], clean_df.select(*columns)
    )
    baseline_categories = create_local_table(
        clean_df.sparkSession,
        [
            (*feature, row.feature_pos)
            for feature, row in zip(layout.features, indicator_rows)
        ],
        "column_name string, category string, feature_pos int",
    )
    status = (
        F.when(F.col("application_count").isNull(), "unused")
        .when(F.col("feature_pos").isNull(), "no_indicator")
        .otherwise("matched")
    )
    return (
        category_counts(clean_df, columns)
        .join(baseline_categories, ["column_name", "category"], "full")
        .select(
            "column_name",
            "category",
            status.alias("status"),
            "feature_pos",
            F.coalesce("application_count", F.lit(0)).alias("application_count"),
        )
    )
