"""Queries that generate monitoring baselines from Gold and validate the stored baseline against it."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import monitoring
from riskframe.operators import drift
from riskframe.operators.baselines import baseline_constraints, baseline_statistics
from riskframe.operators.encoding import FeatureLayout
from riskframe.plans.layers import build_gold_table, create_lake_with_gold
from riskframe.runtime import workspace
from riskframe.sources.baseline import (
    read_baseline,
    read_constraints,
    read_stored_baseline,
    write_constraints,
)
from riskframe.sources.lake import Lake


def generate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job on all of Gold and return the per-feature statistics read from its output file."""
    lake = create_lake_with_gold(spark, data_dir, "baseline")
    monitoring.generate_baseline(spark, lake.root)
    return read_baseline(spark, lake.statistics).drop(
        "inferred_type", "is_numeric", "true_share"
    )


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-feature type, completeness and sign constraints for inference traffic, then read them back."""
    gold_df = build_gold_table(spark, data_dir)
    path = Lake(workspace(spark, "constraints")).constraints
    write_constraints(
        baseline_constraints(baseline_statistics(gold_df, FeatureLayout.fit(gold_df))),
        path,
    )
    return read_constraints(spark, path)


def baseline_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether current Gold has drifted from the stored baseline, which retraining does not refresh."""
    return drift.baseline_staleness(
        build_gold_table(spark, data_dir), read_stored_baseline(spark, data_dir)
    )
