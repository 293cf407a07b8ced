"""Tests for feature layouts, persisted feature matrices and stratified splits."""

import csv
import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskframe.operators import encoding
from riskframe.operators.encoding import FeatureLayout
from riskframe.plans import features
from riskframe.plans.features_sql import DENSE_MATRIX, SPARSE_MATRIX
from riskframe.plans.layers import build_gold_table
from riskframe.plans.layers_sql import GOLD
from riskframe.runtime import TooLargeError, create_local_table
from tests.support import assert_matches_sql, evaluate, rows, run_sql, sql_rows


def applicants(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).select(
        F.col("id").alias("sk_id_curr"),
        (F.col("id") >= num_negatives).cast("int").alias("target"),
    )


def test_one_hot_encodes_first_category_nulls_and_unseen_values_as_zeros(spark):
    schema = "sk_id_curr int, target int, c string, only string, n double"
    training_rows = [
        (1, 0, "b", "x", 1.5),
        (2, 1, "a", "x", None),
        (3, 0, None, "x", 0.0),
        (4, 0, "Z", "x", 2.0),
    ]
    layout = FeatureLayout.fit(create_local_table(spark, training_rows, schema))
    encoded_df = encoding.one_hot(
        create_local_table(spark, [*training_rows, (5, 0, "B", "y", 3.0)], schema),
        layout,
        keep=["sk_id_curr"],
    )
    assert encoded_df.columns == ["sk_id_curr", "n", "c_a", "c_b"]
    assert rows(encoded_df) == [
        (1, 1.5, 0, 1),
        (2, None, 1, 0),
        (3, 0, 0, 0),
        (4, 2, 0, 0),
        (5, 3, 0, 0),
    ]


def test_layout_matches_pandas_get_dummies(spark, awkward_tables):
    gold_df = build_gold_table(spark, awkward_tables)
    layout = FeatureLayout.fit(gold_df)
    features_pdf = (
        run_sql(GOLD, awkward_tables)
        .to_pandas()
        .sort_values("sk_id_curr")
        .drop(columns=["sk_id_curr", "target"])
    )
    dummies = pd.get_dummies(features_pdf, drop_first=True)

    assert layout.names == list(dummies.columns)
    assert (
        FeatureLayout.from_names(layout.names, gold_df)
        == FeatureLayout.from_document(layout.to_document())
        == layout
    )
    assert (
        FeatureLayout.from_vocabulary(
            features.category_vocabulary(spark, awkward_tables), gold_df
        )
        == layout
    )
    vectors = [
        vector for _, _, vector in rows(encoding.feature_matrix(gold_df, layout))
    ]
    np.testing.assert_allclose(
        np.array(vectors, dtype=float), dummies.to_numpy(dtype=float), rtol=1e-12
    )


def test_sparse_encoding_falls_back_to_join_for_oversized_vocabulary(
    spark, many_partitions, awkward_tables
):
    gold_df = build_gold_table(spark, awkward_tables)
    with pytest.raises(TooLargeError):
        FeatureLayout.fit(gold_df, max_categories=10)
    assert_matches_sql(
        encoding.sparse_feature_entries(gold_df, max_categories=10),
        SPARSE_MATRIX,
        awkward_tables,
    )


def test_feature_without_source_column_raises(spark):
    with pytest.raises(ValueError, match="no column provides"):
        FeatureLayout.from_names(
            ["n", "colour_red"], create_local_table(spark, [], "n int, shape string")
        )


def test_category_at_exactly_one_percent_is_not_rare(spark):
    categories_df = create_local_table(
        spark, [("a",)] * 2 + [("b",)] + [(None,)] * 197, "c string"
    )
    collapsed_df = encoding.collapse_rare_categories(categories_df, "c", "group")
    assert set(rows(collapsed_df)) == {
        ("a", "a", False),
        ("b", "Other", True),
        (None, None, False),
    }


def test_stress_changes_only_the_named_features(spark):
    names = ["amt_credit", "age", "amt_income_total"]
    stressed = evaluate(
        spark,
        encoding.stress_vector(F.col("x"), names),
        [[1.0, 2.0, None]],
        "array<double>",
    )
    assert stressed == [[5.0, 2.0, None]]
    with pytest.raises(ValueError, match="amt_credit"):
        encoding.stress_vector(F.col("x"), names[1:])


def test_persisted_matrices_contain_each_application_once(spark, awkward_tables):
    summary = rows(features.preprocess_train_test(spark, awkward_tables))
    split_counts = Counter(
        rows(features.stratified_split(spark, awkward_tables), "split_name", "target")
    )
    aggregates_sql = (
        "max(feature_pos) + 1, sum(feature_value) FILTER (feature = 'amt_credit')"
    )
    ((num_features, total_credit),) = sql_rows(
        f"SELECT {aggregates_sql} FROM ({DENSE_MATRIX})", awkward_tables
    )
    assert {
        (name, target): count for name, target, count, _, _ in summary
    } == split_counts
    assert {num_fields for _, _, _, num_fields, _ in summary} == {num_features + 1}
    assert sum(amount for *_, amount in summary) == pytest.approx(total_credit)


def make_scored_gold(spark, records):
    """Build a Gold table from (key, label, category, score, missing flag) rows.

    Both external score columns use the same score and missing flag.
    """
    schema = "sk_id_curr bigint, target int, kind string, ext_source_1 double, ext_source_1_missing int"
    copied_columns = {
        "ext_source_3": F.col("ext_source_1"),
        "ext_source_3_missing": F.col("ext_source_1_missing"),
    }
    return create_local_table(spark, records, schema).withColumns(copied_columns)
