"""Tests for stored tree ensembles, serving jobs, the capture log and the model registry."""

import json
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import evaluation
from riskframe.operators import captures
from riskframe.operators.ensembles import Ensemble, Node, margins
from riskframe.plans import holdout
from riskframe.plans.holdout_sql import VALID_LINES
from riskframe.policy import PENDING
from riskframe.runtime import get_shared_dir
from riskframe.sources import models
from riskframe.sources.lake import Lake
from riskframe.sources.registry import Registry
from riskframe.sources.tables import read_table
from tests.support import evaluate, rows, sql_rows

THREE_WAY_TREE = (
    Node(0, 1.0, 1, 2, 3),
    Node(leaf=-1.0),
    Node(leaf=2.0),
    Node(leaf=0.5),
)


def compute_reference_margin(ensemble, vector):
    """Compute the margin by traversing each tree and summing the leaf values reached."""
    margin = 0.0
    for tree in ensemble.trees:
        node = tree[0]
        while node.leaf is None:
            value = vector[node.feature_pos]
            if value is None:
                node = tree[node.missing_node]
            else:
                node = tree[node.yes_node if value < node.threshold else node.no_node]
        margin += node.leaf
    return margin


def get_latest_workspace(spark, prefix):
    return str(
        max(
            Path(get_shared_dir(spark)).glob(f"{prefix}-*"),
            key=lambda folder: folder.stat().st_mtime,
        )
    )


def read_json_lines(folder):
    return [
        json.loads(line)
        for part_file in Path(folder).rglob("*.json")
        for line in part_file.read_text().splitlines()
    ]


def test_threshold_value_takes_right_branch_and_null_takes_missing_branch(spark):
    model = Ensemble((THREE_WAY_TREE, (Node(leaf=0.0),)))
    actual = evaluate(
        spark,
        margins(F.col("x"), [model]),
        [[0.9], None, [1.0], [None]],
        "array<double>",
    )
    assert actual == [[-1.0], None, [2.0], [0.5]]
    assert evaluate(spark, margins(F.col("x"), [model]), [None], "array<double>") == [
        None
    ]


def test_rejects_vectors_of_different_lengths(spark):
    with pytest.raises(Exception, match="differ in length"):
        evaluate(
            spark,
            margins(F.col("x"), [Ensemble((THREE_WAY_TREE,))]),
            [[1.0], [1.0, 2.0, 3.0]],
            "array<double>",
        )


def test_batch_scoring_of_model_variants_matches_reference_traversal(
    spark, tiny_tables
):
    model = models.load_stored_model(spark, tiny_tables).ensemble
    rng = random.Random(4)
    valid_rows = rows(holdout.holdout_matrix(spark, tiny_tables), "features")
    vectors = [
        [None if rng.random() < 0.1 else value for value in vector]
        for (vector,) in valid_rows
    ]
    variants = [
        model,
        model.first(7),
        model.without(20),
        model.renumbered([None, *range(188, -1, -1)]),
    ]
    assert evaluate(spark, margins(F.col("x"), variants), vectors, "array<double>") == [
        [
            compute_reference_margin(model, v),
            compute_reference_margin(variants[1], v),
            compute_reference_margin(model, [*v[:20], None, *v[21:]]),
            compute_reference_margin(model, [None, *v[188::-1]]),
        ]
        for v in vectors
    ]


def test_csv_and_json_payloads_match_source_line(spark, awkward_tables):
    payloads = rows(holdout.build_scoring_payloads(spark, awkward_tables))
    lines = sql_rows(VALID_LINES, awkward_tables)
    for (*payload_key, csv_payload, json_payload), (*line_key, tokens, vector) in zip(
        payloads, lines, strict=True
    ):
        assert payload_key == line_key
        assert csv_payload.split(",") == [
            "nan" if value is None else token.strip()
            for token, value in zip(tokens, vector)
        ]
        assert json.loads(json_payload, parse_constant={"NaN": None}.__getitem__) == {
            "features": vector
        }


def test_evaluation_report_has_nested_schema(spark, tiny_tables, root):
    trees_df = read_table(spark, tiny_tables, "model_trees").filter(
        "model_name = 'gbt-c'"
    )
    non_defaults_df = read_table(spark, tiny_tables, "holdout_lines").filter(
        "line LIKE '0,%'"
    )
    evaluation.evaluate_stored(non_defaults_df, trees_df, root)
    values = {"auc": None, "recall": 0.0, "precision": 0.0}
    expected_metrics = {
        name: {"value": value, "standard_deviation": "NaN"}
        for name, value in values.items()
    }
    assert read_json_lines(Lake(root).evaluations) == [
        {"binary_classification_metrics": expected_metrics}
    ]


def test_models_are_batched_by_node_limit(spark, tiny_tables):
    batches = models.batch_model_names(
        read_table(spark, tiny_tables, "model_trees"), max_nodes=9_000
    )
    assert batches == [
        ["gbt-a"],
        ["gbt-b", "gbt-c"],
        ["gbt-d"],
        ["gbt-e", "gbt-f", "gbt-g"],
    ]


def test_registration_is_idempotent(spark, small_tables, root):
    registry = Registry(spark, Lake(root).registry)
    lines_df, trees_df, packages_df = (
        read_table(spark, small_tables, name)
        for name in ("holdout_lines", "model_trees", "model_packages")
    )
    snapshots = []
    for _ in range(2):
        registry.adopt(packages_df)
        evaluation.register_passing(lines_df, trees_df, root)
        snapshots.append(rows(registry.packages()))
    assert snapshots[0] == snapshots[1] and snapshots[0][:4] == rows(packages_df)
    assert {status for _, _, status, *_ in snapshots[0][4:]} == {PENDING}
    assert registry.load(PENDING).name == snapshots[0][-1][1]


def test_model_is_served_only_while_approved(spark, root):
    registry = Registry(spark, root)
    ensemble = Ensemble((THREE_WAY_TREE,))
    registry.store("first/try", ensemble, ["age"])
    registry.register({"first/try": {"ext_source_1": 0.5, "ext_source_3": 0.25}})
    with pytest.raises(models.ModelNotFoundError):
        registry.load()
    with pytest.raises(models.ModelNotFoundError):
        registry.decide(2, approve=True)

    registry.decide(1, approve=True)
    model = registry.load()
    assert (
        model.version,
        model.ensemble,
        model.features,
        model.fills["ext_source_3"],
    ) == (1, ensemble, ["age"], 0.25)
    assert (
        compute_reference_margin(model.reading(["income", "age"]).ensemble, [0.0, 5.0])
        == 2.0
    )

    registry.decide(1, approve=False)
    with pytest.raises(models.ModelNotFoundError):
        registry.load()
