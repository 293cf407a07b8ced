"""Silver and Gold layers, built from the ``applications`` and ``bureau_credits`` tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import etl
from riskframe.operators import history
from riskframe.operators.cleaning import column_medians
from riskframe.runtime import workspace
from riskframe.sources.lake import Lake
from riskframe.sources.layers import write_layer
from riskframe.sources.tables import read_table


def read_raw_tables(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the applications and bureau credits, passing ``spread`` to ``read_table`` for the applications only."""
    return read_table(spark, data_dir, "applications", spread), read_table(
        spark, data_dir, "bureau_credits"
    )


def build_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned applications to their credit history aggregates without writing any layer."""
    medians = column_medians(read_table(spark, data_dir, "applications"))
    return history.build_gold(
        *history.build_silver(*read_raw_tables(spark, data_dir, spread=True), medians)
    )


def create_lake_with_gold(
    spark: SparkSession, data_dir: str, workspace_name: str
) -> Lake:
    """Create a lake containing the Gold table for downstream jobs."""
    lake = Lake(workspace(spark, workspace_name))
    write_layer(build_gold_table(spark, data_dir), lake.gold)
    return lake


def silver_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Silver history table, with eight aggregates of each applicant's prior credits."""
    return etl.write_history(
        read_table(spark, data_dir, "bureau_credits"), workspace(spark, "silver")
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both Silver tables, then write and return the Gold training table built from them."""
    applications, credits = read_raw_tables(spark, data_dir)
    root = workspace(spark, "gold")
    etl.write_silver(applications, credits, column_medians(applications), root)
    return etl.silver_to_gold(spark, root)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and unmatched applicants and credits in the Gold join."""
    return history.compute_history_coverage(*read_raw_tables(spark, data_dir))


def active_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outstanding debt by credit type for the active credits counted in Gold's ``bureau_active_count``."""
    return history.aggregate_active_exposure(
        read_table(spark, data_dir, "bureau_credits"), ["credit_type"]
    )
