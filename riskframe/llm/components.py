"""Distributed union-find over an edge list."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.steps import Stored, store
from riskframe.llm.tasks import coalesce_batches, prepare_workers
from riskframe.runtime import get_shared_dir
from riskframe.sources.files import staging_directory

EDGES_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> Stored:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` holds undirected edges as two columns of node ids. Duplicates, self-loops and nulls are ignored.
    Each iteration first runs union-find within each partition. Across partitions, it then attaches every node
    to its smallest neighbour, compresses paths and contracts the trees. Every two iterations at least halve
    the node count. No step collects a node's full adjacency list.
    """
    spark = links.sparkSession
    prepare_workers(spark)
    with staging_directory(spark, get_shared_dir(spark)) as staging_dir:
        materialize = partial(store, folder=staging_dir)
        edges = materialize(_normalize_edges(links.toDF("node", "root")))
        roots = edges.table.limit(0)
        while edges.rows:
            coalesced = edges.table.coalesce(edges.rows // EDGES_PER_TASK + 1)
            edges = materialize(
                coalesced.mapInArrow(
                    partial(_union_find_batches, links=EDGES_PER_TASK),
                    "node long, root long",
                )
            )
            forest = _compress_paths(
                materialize(
                    edges.table.groupBy("node").agg(F.min("root").alias("root"))
                ),
                materialize,
            )
            roots = find_roots(roots, forest, "root").unionByName(forest.table)
            if forest.rows == edges.rows:
                break
            edges = materialize(
                _normalize_edges(
                    find_roots(find_roots(edges.table, forest, "node"), forest, "root")
                )
            )
        return store(roots)


def find_roots(df: DataFrame, forest: Stored, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root in ``forest``. Unmatched nodes are left unchanged."""
    parents = forest.select(F.col("node").alias(column), F.col("root").alias("parent"))
    return (
        parents.lookup(df, [column], "left")
        .withColumn(column, F.coalesce("parent", column))
        .drop("parent")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()


def _union_find_batches(
    batches: Iterator[pa.RecordBatch], links: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on batches of about ``links`` edges.

    Emits an edge from each non-root node to the smallest node of its component within the batch.
    """
    for batch in coalesce_batches(batches, links):
        nodes, endpoints = np.unique(
            [batch["node"].to_numpy(), batch["root"].to_numpy()], return_inverse=True
        )
        parents = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        roots = nodes[parents]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _compress_paths(
    forest: Stored, materialize: Callable[[DataFrame], Stored]
) -> Stored:
    """Apply pointer jumping, which halves every path per iteration, until each node points to its root."""
    while not forest.lookup(
        forest.table.select(F.col("root").alias("node")), ["node"], "left_semi"
    ).isEmpty():
        forest = materialize(find_roots(forest.table, forest, "root"))
    return forest
