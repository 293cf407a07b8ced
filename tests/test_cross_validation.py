"""Tests that sharing encoding and scoring across folds yields the same models as training each fold independently."""

import pytest
from riskframe.operators.cleaning import column_medians
from riskframe.operators.encoding import Feature, FeatureLayout, feature_matrix
from tests.support import rows


def make_synthetic_gold(spark, num_rows):
    """Build a synthetic Gold table in which each third of the rows has its own score range and its own category.

    One of these categories sorts before all other values.
    """
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS sk_id_curr",
        "int(id % 7 = 0 OR id % 5 = 0 OR hash(id, 1) > 1e9) AS target",
        "if(id % 7 = 0, NULL, hash(id, 1) / 2e9D + id % 3) AS ext_source_1",
        "if(id % 3 = 0, hash(id, 3) / 2e9D, NULL) AS ext_source_3",
        "if(id % 5 = 0, array('a', 'n', 'z')[int(id % 3)], array('m', 'x', NULL, 'm')[int(id % 4)]) AS kind",
    )


def test_union_rejects_layouts_with_different_category_groupings():
    features = (Feature("kind", "Other"),)
    with pytest.raises(ValueError, match="different categories"):
        FeatureLayout.union(
            [FeatureLayout(features), FeatureLayout(features, {"kind": ["a"]})]
        )
