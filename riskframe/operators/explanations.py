"""Explanations for high-risk scores, based on feature contributions along each tree's decision path.

A node's expected value is the mean leaf value of all applications that pass through it. Each split attributes the
change in expected value to its feature, so an application's contributions sum to its log-odds minus the mean.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import string_array_literal
from riskframe.operators import ensembles
from riskframe.operators.encoding import FEATURES
from riskframe.operators.scoring import StoredModel
from riskframe.policy import APPLICANT_KEY, PROBABILITY_COL
from riskframe.runtime import get_cluster_parallelism, collect_small

_MIN_CONTRIBUTION = 1e-6
_COMPARISON_DECIMALS = 9


def explain_high_risk(
    scored_df: DataFrame, model: StoredModel, max_reasons: int = 4
) -> DataFrame:
    """Return the top positive feature contributions for each high-risk application, one per row, ranked by ``reason_no``.

    ``scored_df`` comes from ``score_applications`` and is read twice. Only the leaf counts and high-risk rows are
    shuffled. The latter shuffle puts scoring and explanation in separate stages, so no task needs two Python workers.
    """
    trees = model.ensemble.trees
    counts_df = ensembles.leaf_counts(scored_df.select(FEATURES), model.ensemble)
    leaf_counts = [np.zeros(len(tree)) for tree in trees]
    for tree_no, node, row_count in collect_small(
        counts_df, "leaves", sum(map(len, trees))
    ):
        leaf_counts[tree_no][node] = row_count
    contribution_tables = [
        _compute_path_contributions(tree, counts)
        for tree, counts in zip(trees, leaf_counts)
    ]

    contributions = ensembles.sum_leaf_contributions(
        F.col(FEATURES), model.ensemble, contribution_tables
    )
    candidate_reasons = F.transform(
        "contributions",
        lambda value, pos: F.struct(
            -F.round(value, _COMPARISON_DECIMALS),
            pos.alias("pos"),
            value.alias("value"),
        ),
    )
    top_reasons = F.slice(
        F.sort_array(
            F.filter(
                candidate_reasons, lambda reason: reason["value"] > _MIN_CONTRIBUTION
            )
        ),
        1,
        max_reasons,
    )
    position = F.col("reason.pos")
    return (
        scored_df.filter(F.col("risk_level") == "high")
        .select(APPLICANT_KEY, FEATURES, PROBABILITY_COL)
        .repartition(get_cluster_parallelism(scored_df.sparkSession), APPLICANT_KEY)
        .withColumn("contributions", contributions)
        .select(
            APPLICANT_KEY,
            FEATURES,
            PROBABILITY_COL,
            F.posexplode(top_reasons).alias("place", "reason"),
        )
        .select(
            APPLICANT_KEY,
            (F.col("place") + 1).alias("reason_no"),
            position.alias("feature_pos"),
            string_array_literal(model.features)[position].alias("feature"),
            F.col(FEATURES)[position].alias("feature_value"),
            F.col("reason.value").alias("contribution"),
            PROBABILITY_COL,
        )
    )


def _compute_path_contributions(
    tree: ensembles.Tree, leaf_counts: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return a tree's split features and their cumulative contributions along the path to each node."""
    split_features = sorted({node.feature_pos for node in tree if node.leaf is None})
    edges, stack = [], [0]
    while stack:
        parent = stack.pop()
        node = tree[parent]
        children = (
            {node.yes_node, node.no_node, node.missing_node}
            if node.leaf is None
            else set()
        )
        edges += [(parent, child) for child in children]
        stack += children

    node_counts = leaf_counts.copy()
    weighted_sums = node_counts * [node.leaf or 0.0 for node in tree]
    for parent, child in reversed(edges):
        node_counts[parent] += node_counts[child]
        weighted_sums[parent] += weighted_sums[child]
    expected_values = weighted_sums / np.maximum(node_counts, 1)

    contributions = np.zeros((len(tree), len(split_features)))
    for parent, child in edges:
        contributions[child] = contributions[parent]
        contributions[child, split_features.index(tree[parent].feature_pos)] += (
            expected_values[child] - expected_values[parent]
        )
    return split_features, contributions
