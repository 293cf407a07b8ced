"""Aggregate credit history into eight measures per applicant and join them to the applications.

History is always aggregated to one row per applicant before the join. Partial aggregation reduces
a hot applicant key to one row per task, so the joins are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import total
from riskframe.operators.cleaning import (
    FillValues,
    clean_applications,
    column_medians,
    flag_missing,
    nan_to_null,
)
from riskframe.policy import ACTIVE_STATUS, APPLICANT_KEY, CREDIT_KEY, FLAGGED_SCORES

HISTORY_MEASURES = (
    "bureau_credit_count",
    "bureau_days_overdue_max",
    "bureau_days_overdue_mean",
    "bureau_credit_sum_total",
    "bureau_credit_sum_debt",
    "bureau_credit_sum_overdue",
    "bureau_credit_prolong_sum",
    "bureau_active_count",
)
HISTORY_MISSING_COL = "bureau_history_missing"
HISTORY_FEATURES = (*HISTORY_MEASURES, HISTORY_MISSING_COL)
MISSING_FLAGS = (*(f"{score}_missing" for score in FLAGGED_SCORES), HISTORY_MISSING_COL)
_OVERDUE_SUM = "_overdue_sum"
_OVERDUE_COUNT = "_overdue_count"


def is_active() -> Column:
    """Return a predicate for active credits. The status match is case- and whitespace-sensitive."""
    return F.col("credit_active") == ACTIVE_STATUS


def filter_active(credits_df: DataFrame) -> DataFrame:
    """Return only the active credits."""
    return credits_df.filter(is_active())


def count_active() -> Column:
    """Count active credits with a non-null ID. Conditional aggregation avoids a second scan and a join."""
    return F.count(F.when(is_active(), F.col(CREDIT_KEY)))


def aggregate_active_exposure(
    credits_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the active credits per group and sum their granted, outstanding and overdue amounts."""
    active_df = filter_active(nan_to_null(credits_df))
    return active_df.groupBy(*group_cols).agg(
        F.count(CREDIT_KEY).alias("active_count"),
        F.count(F.when(F.col("credit_day_overdue") > 0, F.col(CREDIT_KEY))).alias(
            "overdue_count"
        ),
        total("amt_credit_sum").alias("credit_total"),
        total("amt_credit_sum_debt").alias("debt_total"),
        total("amt_credit_sum_overdue").alias("overdue_total"),
    )


def rollup_history(credits_df: DataFrame, key: str = APPLICANT_KEY) -> DataFrame:
    """Build the Silver history, one row of measures per applicant, in one scan and one shuffle.

    Rows are not deduplicated, and a measure with no non-null inputs is null.
    """
    return drop_merge_columns(build_mergeable_history(credits_df, key))


def build_mergeable_history(
    credits_df: DataFrame, key: str = APPLICANT_KEY, **extra_aggs: Column
) -> DataFrame:
    """Build the ``rollup_history`` measures plus the sum and count needed to update the mean incrementally.

    ``extra_aggs`` are additional aggregates per applicant.
    """
    overdue_sum = F.sum("credit_day_overdue")
    overdue_count = F.count("credit_day_overdue")
    return (
        nan_to_null(credits_df)
        .groupBy(key)
        .agg(
            F.count(CREDIT_KEY).alias("bureau_credit_count"),
            F.max("credit_day_overdue").alias("bureau_days_overdue_max"),
            F.try_divide(overdue_sum, overdue_count).alias("bureau_days_overdue_mean"),
            F.sum("amt_credit_sum").alias("bureau_credit_sum_total"),
            F.sum("amt_credit_sum_debt").alias("bureau_credit_sum_debt"),
            F.sum("amt_credit_sum_overdue").alias("bureau_credit_sum_overdue"),
            F.sum("cnt_credit_prolong").alias("bureau_credit_prolong_sum"),
            count_active().alias("bureau_active_count"),
            overdue_sum.alias(_OVERDUE_SUM),
            overdue_count.alias(_OVERDUE_COUNT),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def merge_histories(
    left_df: DataFrame, right_df: DataFrame, key: str = APPLICANT_KEY
) -> DataFrame:
    """Merge two ``build_mergeable_history`` results into one that covers the credits of both."""
    merge_aggs = {name: F.sum(name) for name in left_df.columns if name != key}
    merge_aggs["bureau_days_overdue_max"] = F.max("bureau_days_overdue_max")
    merge_aggs["bureau_days_overdue_mean"] = F.try_divide(
        merge_aggs[_OVERDUE_SUM], merge_aggs[_OVERDUE_COUNT]
    )
    return (
        left_df.unionByName(right_df)
        .groupBy(key)
        .agg(*(measure.alias(name) for name, measure in merge_aggs.items()))
    )


def drop_merge_columns(history_df: DataFrame) -> DataFrame:
    """Drop the helper columns that ``build_mergeable_history`` adds for merging."""
    return history_df.drop(_OVERDUE_SUM, _OVERDUE_COUNT)


def join_history(
    applications_df: DataFrame, rollup_df: DataFrame, key: str = APPLICANT_KEY
) -> DataFrame:
    """Left-join history measures to the applications. Both sides grow with the data, so there is no broadcast hint."""
    return applications_df.join(rollup_df, key, "left")


def flag_no_history(joined_df: DataFrame) -> DataFrame:
    """Flag applications with no matching history. A rollup's count is never null, so null always means no match."""
    return joined_df.withColumn(
        HISTORY_MISSING_COL, F.col("bureau_credit_count").isNull().cast("int")
    )


def fill_zero(df: DataFrame, columns: Sequence[str] = HISTORY_MEASURES) -> DataFrame:
    """Replace nulls with 0, preserving each column's type."""
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def build_silver(
    raw_df: DataFrame, credits_df: DataFrame, medians: FillValues | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned applications and the history rollup. Exact medians are computed if none are provided."""
    return clean_applications(
        raw_df, column_medians(raw_df) if medians is None else medians
    ), rollup_history(credits_df)


def build_gold(clean_df: DataFrame, rollup_df: DataFrame) -> DataFrame:
    """Build the Gold table: one row per application, with zero-filled history measures and a no-history flag."""
    return fill_zero(flag_no_history(join_history(clean_df, rollup_df)))


def add_missing_flags(raw_df: DataFrame, credits_df: DataFrame) -> DataFrame:
    """Add Gold's three missing-data flags to the raw applications. Only the join key of ``credits_df`` is read."""
    flagged_df = flag_missing(nan_to_null(raw_df))
    history_keys_df = (
        credits_df.select(APPLICANT_KEY)
        .distinct()
        .withColumn(HISTORY_MISSING_COL, F.lit(0))
    )
    return join_history(flagged_df, history_keys_df).fillna({HISTORY_MISSING_COL: 1})


def compute_history_coverage(
    applications_df: DataFrame, credits_df: DataFrame
) -> DataFrame:
    """Summarize Gold join coverage in four rows: ``matched``, ``no_history``, ``orphan`` and ``no_id``."""
    history_df = (
        nan_to_null(credits_df)
        .groupBy(APPLICANT_KEY)
        .agg(F.count("*").alias("rows"), F.sum("amt_credit_sum").alias("amount"))
    )
    joined_df = applications_df.select(
        APPLICANT_KEY, F.lit(True).alias("applied")
    ).join(history_df, APPLICANT_KEY, "full")
    has_id, has_application, has_history = (
        F.col(name).isNotNull() for name in (APPLICANT_KEY, "applied", "rows")
    )

    def build_summary(category: str, condition: Column) -> Column:
        return F.struct(
            F.lit(category).alias("coverage"),
            F.count_if(condition & has_id).alias("applicant_count"),
            total(F.when(condition, F.col("rows"))).alias("credit_rows"),
            total(F.when(condition, F.col("amount"))).alias("credit_total"),
            F.coalesce(
                F.max(F.when(condition & has_id, F.col("rows"))), F.lit(0)
            ).alias("longest_history"),
        )

    summaries = F.array(
        build_summary("matched", has_application & has_history),
        build_summary("no_history", has_application & ~has_history),
        build_summary("orphan", has_id & ~has_application),
        build_summary("no_id", ~has_id),
    )
    return joined_df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
