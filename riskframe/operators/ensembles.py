"""Scoring with stored boosted trees.

As SQL, a model's thousands of branches would take longer to compile than to run. The trees are
instead applied to whole Arrow batches with NumPy: one vector comparison per node, no Python per row.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskframe.functions.decisions import sigmoid

# Tasks carry this module's code with them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A leaf, or a test that leads to ``yes_node`` strictly below the threshold. Element 0 is a tree's root."""

    feature_pos: int | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    missing_node: int | None = None
    leaf: float | None = None

    def blinded(self) -> "Node":
        """This test, sending every row the way of missing values."""
        return self._replace(yes_node=self.missing_node, no_node=self.missing_node)


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order. The leaves that a vector reaches add up to its log-odds of default."""

    trees: tuple[Tree, ...]

    def first(self, count: int) -> "Ensemble":
        """The model as it stood after ``count`` trees."""
        return Ensemble(self.trees[:count])

    def without(self, feature_pos: int) -> "Ensemble":
        """The model as it behaves when one feature is always missing."""
        return self._rewritten(
            lambda node: node.blinded() if node.feature_pos == feature_pos else node
        )

    def renumbered(self, positions: Sequence[int | None]) -> "Ensemble":
        """The model for vectors in which feature ``i`` is at ``positions[i]``, or absent where that is None."""

        def move(node: Node) -> Node:
            position = positions[node.feature_pos]
            return (
                node.blinded()
                if position is None
                else node._replace(feature_pos=position)
            )

        return self._rewritten(move)

    def _rewritten(self, change_test: Callable[[Node], Node]) -> "Ensemble":
        """Trees that come out unchanged stay the same objects, which lets ``margins`` share their work."""
        changed = (
            tuple(change_test(node) if node.leaf is None else node for node in tree)
            for tree in self.trees
        )
        return Ensemble(
            tuple(old if new == old else new for old, new in zip(self.trees, changed))
        )


def margins(vector: Column, ensembles: Sequence[Ensemble]) -> Column:
    """An array with each model's log-odds for the vector; null for a null vector.

    Vectors cross to Python once for all models, and a tree that models share is applied once.
    """
    forests = [ensemble.trees for ensemble in ensembles]

    def tree_margins(vectors: pa.Array) -> pa.Array:
        return _score_batch(forests, vectors)

    # Left as deterministic, the call would be copied into any filter on its result and run twice.
    return F.arrow_udf(tree_margins, ArrayType(DoubleType())).asNondeterministic()(
        vector
    )


def probability(vector: Column, ensemble: Ensemble) -> Column:
    """One model's probability of default for the vector."""
    return sigmoid(margins(vector, [ensemble])[0])


def leaf_counts(vectors: DataFrame, ensemble: Ensemble) -> DataFrame:
    """How many ``rows`` of a one-column table of vectors end in each ``node`` of each ``tree_no``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (len(ensemble.trees), max(map(len, ensemble.trees))), np.int64
        )
        for batch in batches:
            columns = to_feature_major(batch[0])
            for tree_counts, tree in zip(counts, ensemble.trees):
                tree_counts += np.bincount(
                    _find_leaf_indices(tree, columns), minlength=len(tree_counts)
                )
        tree_no, node = np.nonzero(counts)
        yield pa.record_batch(
            {"tree_no": tree_no, "node": node, "rows": counts[tree_no, node]}
        )

    by_task = vectors.mapInArrow(count, "tree_no long, node long, rows long")
    return by_task.groupBy("tree_no", "node").agg(F.sum("rows").alias("rows"))


def sum_leaf_contributions(
    vector: Column, ensemble: Ensemble, tables: Sequence[tuple[list[int], np.ndarray]]
) -> Column:
    """Per feature, the sum over the trees of a figure of the leaf that the vector reaches.

    Each tree's table lists some feature positions, and holds a row of figures for them per node.
    """

    def leaf_sums(vectors: pa.Array) -> pa.Array:
        columns = to_feature_major(vectors)
        sums = np.zeros(columns.shape)
        for tree, (positions, figures) in zip(ensemble.trees, tables):
            sums[positions] += figures.T.take(_find_leaf_indices(tree, columns), axis=1)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(offsets, sums.T.ravel())

    return F.arrow_udf(leaf_sums, ArrayType(DoubleType()))(vector)


def _score_batch(forests: Sequence[Sequence[Tree]], vectors: pa.Array) -> pa.Array:
    present = vectors.drop_null()
    totals = np.zeros((len(forests), len(present)))
    if len(present):
        columns = to_feature_major(present)
        for trees in zip_longest(*forests):
            distinct = {id(tree): tree for tree in trees if tree is not None}
            leaves = {
                key: _leaf_values(tree, columns) for key, tree in distinct.items()
            }
            for total, tree in zip(totals, trees):
                if tree is not None:
                    total += leaves[id(tree)]
    ends = np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False)) * len(forests)
    offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
    return pa.ListArray.from_arrays(offsets, totals.T.ravel(), mask=vectors.is_null())


def to_feature_major(vectors: pa.Array) -> np.ndarray:
    """The batch with each feature's values next to each other, and NaN for null."""
    if len(vectors.value_lengths().unique()) > 1:
        raise ValueError(
            "feature vectors differ in length; validate them before scoring"
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)


def _leaf_values(tree: Tree, columns: np.ndarray) -> np.ndarray:
    return np.array([node.leaf or 0.0 for node in tree]).take(
        _find_leaf_indices(tree, columns)
    )


def _find_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """The node in which each vector ends."""
    node_id = np.min_scalar_type(len(tree)).type

    def reached(index: int) -> np.ndarray:
        node = tree[index]
        if node.leaf is not None:
            return node_id(index)
        if node.yes_node == node.no_node == node.missing_node:
            return reached(node.yes_node)
        values = columns[node.feature_pos]
        yes = reached(node.yes_node)
        no = reached(node.no_node)
        # NaN fails every comparison, so the direction of the test decides where missing values go.
        if node.missing_node == node.yes_node:
            return branchless_where(values >= node.threshold, no, yes)
        ends = branchless_where(values < node.threshold, yes, no)
        if node.missing_node == node.no_node:
            return ends
        return branchless_where(np.isnan(values), reached(node.missing_node), ends)

    return np.broadcast_to(reached(0), columns.shape[1])


def branchless_where(
    condition: np.ndarray, then: np.ndarray, otherwise: np.ndarray
) -> np.ndarray:
    """``np.where`` for small integers, without its unpredictable branch per element."""
    return otherwise ^ (condition.view(np.uint8) * (then ^ otherwise))
