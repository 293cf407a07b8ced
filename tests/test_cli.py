"""Tests for the CLI commands, in the order they would be run on a new installation."""

import json

import pytest

from riskframe.cli import main
from riskframe.functions.tokens import vector_to_payload
from riskframe.operators.encoding import stress_vector
from riskframe.plans.holdout_sql import STORED_MODEL_METRICS
from riskframe.sources.models import ModelNotFoundError
from tests.support import rows, sql_rows


def test_register_stored_filters_external_models_by_auc_on_csv_matrix(
    spark, small_tables, tmp_path, root, capsys
):
    matrix_path = str(tmp_path / "matrix")
    spark.read.parquet(f"{small_tables}/holdout_lines.parquet").select(
        "line"
    ).write.text(matrix_path)
    main(
        [
            "register-stored",
            "--root",
            root,
            "--trees",
            f"{small_tables}/model_trees.parquet",
            "--matrix",
            matrix_path,
        ]
    )
    passing_models = sql_rows(
        f"SELECT model_name, auc FROM ({STORED_MODEL_METRICS}) WHERE auc >= 0.70",
        small_tables,
    )
    assert json.loads(capsys.readouterr().out) == pytest.approx(dict(passing_models))


def test_query_command_runs_named_query_and_rejects_unknown_name(
    spark, tiny_tables, root
):
    main(
        [
            "query",
            "profiling.class_balance",
            "--data-dir",
            tiny_tables,
            "--output",
            root,
        ]
    )
    assert rows(spark.read.parquet(root), "row_count") == [(300,)]
    with pytest.raises(SystemExit):
        main(["query", "profiling.horoscope", "--data-dir", tiny_tables])
