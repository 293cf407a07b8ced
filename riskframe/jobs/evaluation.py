"""Evaluate and register externally trained models stored as trees."""

from pyspark.sql import DataFrame

from riskframe.operators.frames import union_parts
from riskframe.operators.holdout import evaluate_models, parse_matrix
from riskframe.operators.metrics import apply_quality_gate
from riskframe.runtime import collect_small
from riskframe.sources.lake import Lake
from riskframe.sources.models import load_ensembles, batch_model_names
from riskframe.sources.registry import Registry
from riskframe.sources.reports import read_evaluation_reports, write_evaluation_reports


def evaluate_stored(matrix_lines: DataFrame, trees: DataFrame, root: str) -> DataFrame:
    """Evaluate every model in ``trees`` on a headerless test matrix and write a report for each.

    Models are evaluated in batches small enough to send to tasks safely, with one pass over the matrix per batch.
    """
    matrix = parse_matrix(matrix_lines)
    batches = batch_model_names(trees) or [[]]
    metrics = union_parts(
        *(evaluate_models(matrix, load_ensembles(trees, names)) for names in batches)
    )
    write_evaluation_reports(metrics, Lake(root).evaluations)
    return metrics


def register_passing(matrix_lines: DataFrame, trees: DataFrame, root: str) -> DataFrame:
    """Evaluate unregistered models and register those that pass the quality gate. Returns the passing reports."""
    spark, lake = trees.sparkSession, Lake(root)
    registry = Registry(spark, lake.registry)
    registered_names = [
        package.model_name
        for package in collect_small(registry.packages(), "model versions")
    ]
    metrics = evaluate_stored(
        matrix_lines, trees.filter(~trees["model_name"].isin(registered_names)), root
    )

    reports = read_evaluation_reports(spark, lake.evaluations).join(
        metrics, "model_name", "left_semi"
    )
    passing_reports = apply_quality_gate(reports)
    passing_names = [
        report.model_name for report in collect_small(passing_reports, "stored models")
    ]
    registry.store_trees(trees.filter(trees["model_name"].isin(passing_names)))
    registry.register(dict.fromkeys(passing_names, {}))
    return passing_reports
