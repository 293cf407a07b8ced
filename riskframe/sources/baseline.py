"""Read and write the monitoring baseline: statistics and constraints documents that list features in vector order.

Both are read into small in-memory tables with one row per feature, which are safe to broadcast.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.encoding import max_features
from riskframe.runtime import collect_small, to_local_table
from riskframe.sources import files
from riskframe.sources.tables import read_table

_STATISTICS_ENTRY = """
    name: string,
    inferred_type: string,
    numerical_statistics: struct<
        common: struct<num_present: bigint, num_missing: bigint>,
        mean: double, std_dev: double, min: double, max: double>,
    string_statistics: struct<buckets: array<struct<value: string, count: bigint>>>
"""
_CONSTRAINTS_ENTRY = """
    name: string, inferred_type: string, completeness: double, num_constraints: struct<is_non_negative: boolean>
"""


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read the statistics document at ``path``."""
    return _parse_statistics(spark.read.text(path, wholetext=True).toDF("content"))


def read_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Read the constraints document at ``path``."""
    return _parse_constraints(spark.read.text(path, wholetext=True).toDF("content"))


def read_stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statistics document from the ``baseline_files`` table."""
    return _parse_statistics(_read_stored_document(spark, data_dir, "statistics.json"))


def read_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the constraints document from the ``baseline_files`` table."""
    return _parse_constraints(
        _read_stored_document(spark, data_dir, "constraints.json")
    )


def feature_names(baseline_df: DataFrame) -> list[str]:
    """Return the feature names ordered by their position in the feature vector."""
    return [row.feature for row in _collect_sorted_by_position(baseline_df)]


def write_baseline(statistics_df: DataFrame, path: str) -> None:
    """Write the result of ``baseline_statistics`` as a statistics document."""
    rows = _collect_sorted_by_position(statistics_df)
    features = [
        {
            "name": row.feature,
            "inferred_type": row.inferred_type,
            "numerical_statistics": {
                "common": {
                    "num_present": row.num_present,
                    "num_missing": row.num_missing,
                },
                "mean": row.mean,
                "std_dev": row.std_dev,
                "min": row.min_value,
                "max": row.max_value,
            },
        }
        for row in rows
    ]
    dataset = {
        "item_count": max(
            (row.num_present + row.num_missing for row in rows), default=0
        )
    }
    files.write_document(
        statistics_df.sparkSession,
        path,
        {"version": 0, "dataset": dataset, "features": features},
    )


def write_constraints(constraints_df: DataFrame, path: str) -> None:
    """Write the result of ``baseline_constraints`` as a constraints document."""
    features = []
    for row in _collect_sorted_by_position(constraints_df):
        entry = {
            "name": row.feature,
            "inferred_type": row.inferred_type,
            "completeness": row.completeness,
        }
        if row.is_non_negative is not None:
            entry["num_constraints"] = {"is_non_negative": row.is_non_negative}
        features.append(entry)
    files.write_document(
        constraints_df.sparkSession, path, {"version": 0, "features": features}
    )


def _read_stored_document(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    return read_table(spark, data_dir, "baseline_files").filter(
        F.col("file_name") == file_name
    )


def _parse_entries(document_df: DataFrame, entry_schema: str) -> DataFrame:
    parsed = F.from_json(
        "content", f"features array<struct<{entry_schema}>>", {"mode": "FAILFAST"}
    )
    entries_df = document_df.select(
        F.posexplode(parsed["features"]).alias("feature_pos", "entry")
    )
    return entries_df.select("feature_pos", "entry.*").withColumnRenamed(
        "name", "feature"
    )


def _parse_statistics(document_df: DataFrame) -> DataFrame:
    counts = F.map_from_entries("string_statistics.buckets")
    num_true, num_false = (
        F.coalesce(F.try_element_at(counts, F.lit(value)), F.lit(0))
        for value in ("True", "False")
    )
    features_df = _parse_entries(document_df, _STATISTICS_ENTRY).select(
        "feature_pos",
        "feature",
        "inferred_type",
        F.col("numerical_statistics").isNotNull().alias("is_numeric"),
        "numerical_statistics.common.num_present",
        "numerical_statistics.common.num_missing",
        "numerical_statistics.mean",
        "numerical_statistics.std_dev",
        F.col("numerical_statistics.min").alias("min_value"),
        F.col("numerical_statistics.max").alias("max_value"),
        F.try_divide(num_true, num_true + num_false).alias("true_share"),
    )
    return to_local_table(
        features_df, "baseline features", max_features(document_df.sparkSession)
    )


def _parse_constraints(document_df: DataFrame) -> DataFrame:
    features_df = _parse_entries(document_df, _CONSTRAINTS_ENTRY).select(
        "feature_pos",
        "feature",
        "inferred_type",
        "completeness",
        "num_constraints.is_non_negative",
    )
    return to_local_table(
        features_df, "baseline features", max_features(document_df.sparkSession)
    )


def _collect_sorted_by_position(features_df: DataFrame) -> list[Row]:
    rows = collect_small(
        features_df, "baseline features", max_features(features_df.sparkSession)
    )
    return sorted(rows, key=lambda row: row.feature_pos)
