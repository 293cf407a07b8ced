"""Raw table profiles that inform column selection, imputation, missing-value flags and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import profiling
from riskframe.operators.frames import union_with_source_name
from riskframe.operators.history import HISTORY_MISSING_COL, add_missing_flags
from riskframe.plans.layers import read_raw_tables
from riskframe.policy import LABEL_COL
from riskframe.sources.tables import read_table


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and fraction of null or NaN values in each raw column."""
    applications_profile, credits_profile = map(
        profiling.missingness_profile, read_raw_tables(spark, data_dir)
    )
    return union_with_source_name(
        "table_name", applications=applications_profile, bureau_credits=credits_profile
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to identify keys, constant columns and the encoded width."""
    applications_profile, credits_profile = map(
        profiling.distinct_profile, read_raw_tables(spark, data_dir)
    )
    return union_with_source_name(
        "table_name", applications=applications_profile, bureau_credits=credits_profile
    )


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each numeric application column as a candidate imputation value."""
    return profiling.median_profile(read_table(spark, data_dir, "applications"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and the corresponding positive class weight for training."""
    return profiling.class_balance(read_table(spark, data_dir, "applications"))


def numeric_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw numeric column's correlation with the label."""
    return profiling.numeric_signal(
        read_table(spark, data_dir, "applications", spread=True)
    )


def categorical_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw category's default rate with the overall rate."""
    return profiling.categorical_signal(read_table(spark, data_dir, "applications"))


def missing_value_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether missingness predicts default, for each column with missing values and for the credit history."""
    applications, credits = read_raw_tables(spark, data_dir)
    column_signals = profiling.missing_value_signal(
        applications, applications.columns
    ).filter(F.col("missing_count") > 0)
    history = add_missing_flags(applications, credits).select(
        LABEL_COL, F.when(F.col(HISTORY_MISSING_COL) == 0, True).alias("bureau_history")
    )
    return column_signals.union(
        profiling.missing_value_signal(history, ["bureau_history"])
    )


def select_columns_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision (keep, impute and flag, or drop) and its reason for each column with missing values."""
    return profiling.select_columns(read_table(spark, data_dir, "applications"))
