"""Approximate nearest neighbours by inner product, using greedy search over an NN-descent graph.

NN-descent (Dong, Charikar and Li, 2011) starts from random neighbours and refines them iteratively,
since a neighbour of a neighbour is likely to be a neighbour. Vectors are hash-partitioned into shards,
each with its own graph. A search can then traverse a graph within a single task, and recall stays
constant as the table grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.ragged import (
    Ragged,
    binary_array,
    distinct,
    hash_columns,
    string_bytes,
)
from riskframe.llm.steps import Stored, store
from riskframe.llm.tasks import prepare_workers, run_offsets, rebatch_by_key
from riskframe.runtime import get_cluster_parallelism

# A node id is a bit-packed (shard, slot in shard) pair. A link is a bit-packed (score, slot) pair, so that
# Spark can merge and rank neighbour lists as plain integers. A score of 0 marks an unscored link.
_SLOT_BITS = 24
_SLOT_MASK = 2**_SLOT_BITS - 1
_CANDIDATES_PER_MEMBER = 6
_MAX_NEIGHBOURHOOD_SIZE = 128
_CONVERGENCE_THRESHOLD = 0.02
_QUERIES_PER_TASK = 16_384
_QUERIES_PER_STEP = 64
_ENTRY_POINTS = 64
_EXPANDED_PER_STEP = 8


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded k-NN graph with one row per distinct vector: ``node``, ``vector``, smallest ``ids`` and ``links``."""

    nodes: DataFrame
    shards: int
    dimension: int
    most_results: int


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct ``vec_id`` and ``vector`` (of doubles) rows with a finite, null-free, non-zero ``embedding``."""
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return typed_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    ).distinct()


def build_graph(
    vectors: DataFrame,
    degree: int = 24,
    rounds: int = 5,
    shard_rows: int = 16_384,
    max_results: int = 100,
) -> NeighbourGraph:
    """Index all valid vectors with ``degree`` neighbours each, running at most ``rounds`` rounds of NN-descent.

    The input is filtered by ``select_valid_vectors``. Identical vectors share a node, so duplicates cannot
    displace other neighbours. Ties are broken by smallest id, so a node stores only the ids that a search
    for up to ``max_results`` can return. Vectors shorter than the longest one are treated as zero-padded.
    """
    prepare_workers(vectors.sparkSession)
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    top_ranked = (
        select_valid_vectors(vectors)
        .withColumn("place", id_rank)
        .filter(F.col("place") <= max_results + 1)
    )
    distinct_vectors = store(
        top_ranked.groupBy("vector").agg(
            F.sort_array(F.collect_list("vec_id")).alias("ids")
        )
    )
    dimension = distinct_vectors.table.agg(F.max(F.size("vector"))).first()[0] or 1
    num_shards = distinct_vectors.rows // shard_rows + 1

    shard_window = Window.partitionBy("shard")
    slot = F.row_number().over(shard_window.orderBy(F.col("ids")[0], "vector")) - 1
    nodes = store(
        distinct_vectors.table.withColumn(
            "shard", F.pmod(F.xxhash64("vector"), F.lit(num_shards))
        ).select(
            (F.shiftleft("shard", _SLOT_BITS) + slot).alias("node"),
            F.count("*").over(shard_window).alias("shard_size"),
            "vector",
            "ids",
        )
    ).table

    init_graph = partial(_init_random_graph, degree=degree, dimension=dimension)
    graph = store(
        nodes.drop("ids").mapInArrow(
            init_graph, "node long, code binary, scale double, links array<long>"
        )
    )
    for _ in range(rounds):
        graph = _run_nn_descent_round(graph, degree)
        if (
            graph.table.agg(F.avg("gained")).first()[0] or 0
        ) <= _CONVERGENCE_THRESHOLD * degree:
            break
    nodes_with_links = nodes.select("node", "vector", "ids").join(
        graph.table.select("node", "links"), "node"
    )
    return NeighbourGraph(
        store(nodes_with_links).table, num_shards, dimension, max_results
    )


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam_width: int = 160
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Queries rejected by ``select_valid_vectors`` return no rows, as does any query against an empty graph.
    A query never matches its own id, and ties are broken by smallest id. Duplicate rows count once. In each
    shard, the search keeps the ``beam_width`` nearest visited nodes and expands them best-first until all
    have been expanded.
    """
    if not 0 < k <= graph.most_results:
        raise ValueError(
            f"this graph answers searches for 1 to {graph.most_results} neighbours"
        )
    valid_queries = store(select_valid_vectors(queries))
    num_blocks = valid_queries.rows // _QUERIES_PER_TASK + 1

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    query_blocks = valid_queries.table.select(
        "vec_id",
        "vector",
        block.alias("block"),
        explode_range(graph.shards).alias("shard"),
    )
    shards = graph.nodes.select(
        "*",
        F.shiftright("node", _SLOT_BITS).alias("shard"),
        explode_range(num_blocks).alias("block"),
    )
    num_partitions = max(
        get_cluster_parallelism(queries.sparkSession),
        min(graph.shards * num_blocks, 2**20),
    )
    group_keys = ("shard", "block")
    dimension = graph.dimension
    query_blocks, shards = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (query_blocks, shards)
    )

    def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
        return _search_shard(
            query_block, nodes, dimension, k + 1, max(beam_width, k + 1)
        )

    candidates = query_blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id long, ids array<long>, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", F.explode("ids").alias("vec_id"), "score")
        .filter(F.col("vec_id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _run_nn_descent_round(graph: Stored, degree: int) -> Stored:
    """Run one local join: compare each node's forward and reverse neighbours pairwise and keep the best links."""
    node, links = F.col("node"), F.col("links")
    neighbour = (
        node - node.bitwiseAND(_SLOT_MASK) + F.col("link").bitwiseAND(_SLOT_MASK)
    )
    bidirectional_edges = F.array(
        F.struct(node.alias("hub"), neighbour.alias("node")),
        F.struct(neighbour.alias("hub"), node.alias("node")),
    )
    with_self_loop = F.array_append(links, node.bitwiseAND(_SLOT_MASK))
    neighbourhoods = graph.table.select(
        node, F.explode(with_self_loop).alias("link")
    ).select(F.inline(bidirectional_edges))

    worst_link = F.coalesce(F.get(links, degree - 1), F.lit(0))
    members = neighbourhoods.join(
        graph.table.select("node", "code", "scale", worst_link.alias("worst")), "node"
    )
    members = members.repartition(
        get_cluster_parallelism(graph.table.sparkSession), "hub"
    ).sortWithinPartitions("hub")
    candidates = members.mapInArrow(
        _propose_neighbours, "node long, offers array<long>"
    )
    candidates_by_node = candidates.groupBy("node").agg(
        F.flatten(F.collect_list("offers")).alias("offers")
    )

    ranked = F.sort_array(F.array_union(links, F.coalesce("offers", links)), asc=False)
    merged = graph.table.join(candidates_by_node, "node", "left").withColumn(
        "best", F.slice(ranked, 1, degree)
    )
    num_updates = F.size(F.array_except("best", links))
    return store(
        merged.select(
            "node",
            "code",
            "scale",
            F.col("best").alias("links"),
            num_updates.alias("gained"),
        )
    )


def _init_random_graph(
    batches: Iterator[pa.RecordBatch], degree: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Assign random neighbours and quantise each vector to int8, since every round replicates it to its neighbours."""
    for batch in batches:
        vectors = _to_matrix(batch["vector"], dimension)
        max_abs = np.abs(vectors).max(axis=1)
        codes = np.rint(vectors / max_abs[:, None] * 127).astype(np.int8)
        nodes = batch["node"].to_numpy().view(np.uint64)
        hash_inputs = np.broadcast_arrays(
            nodes[:, None], np.arange(degree, dtype=np.uint64)
        )
        slots = (hash_columns(*hash_inputs) >> np.uint64(1)).view(np.int64) % batch[
            "shard_size"
        ].to_numpy()[:, None]
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "code": binary_array(Ragged(codes.ravel(), row_offsets * dimension)),
                "scale": max_abs / 127,
                "links": Ragged(slots.ravel(), row_offsets * degree).to_lists(),
            }
        )


def _propose_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's nearest candidates within a neighbourhood, if they outrank its current worst neighbour."""
    for batch in rebatch_by_key(batches, "hub"):
        hubs = batch["hub"].to_numpy()
        nodes = batch["node"].to_numpy()
        dedup_keys = (
            np.cumsum(np.diff(hubs, prepend=hubs[0]) != 0) << _SLOT_BITS
            | nodes & _SLOT_MASK
        )
        batch = batch.take(np.unique(dedup_keys, return_index=True)[1])
        hubs, nodes, scales = (
            batch[name].to_numpy() for name in ("hub", "node", "scale")
        )
        codes = (
            string_bytes(batch["code"])
            .values.view(np.int8)
            .reshape(len(batch), -1)
            .astype(np.float64)
        )

        candidate_rows = np.zeros((len(batch), _CANDIDATES_PER_MEMBER), np.int64)
        scores = np.full(candidate_rows.shape, -np.inf)
        for start, end in _split_neighbourhoods(hubs):
            # Dot products of the integer codes are exact, so a pair has the same score in every neighbourhood.
            products = codes[start:end] @ codes[start:end].T * scales[start:end]
            np.fill_diagonal(products, -np.inf)
            count = min(_CANDIDATES_PER_MEMBER, end - start)
            top_indices = np.argpartition(products, -count, axis=1)[:, -count:]
            candidate_rows[start:end, :count] = start + top_indices
            scores[start:end, :count] = products[
                np.arange(end - start)[:, None], top_indices
            ]

        links = (
            _to_sort_keys(scores * scales[:, None]) << _SLOT_BITS
            | nodes[candidate_rows] & _SLOT_MASK
        )
        is_improvement = (links > batch["worst"].to_numpy()[:, None]) & (
            scores > -np.inf
        )
        has_candidates = is_improvement.any(axis=1)
        candidate_links = Ragged.of_lengths(
            links[is_improvement], is_improvement.sum(axis=1)[has_candidates]
        )
        yield pa.record_batch(
            {"node": nodes[has_candidates], "offers": candidate_links.to_lists()}
        )


def _split_neighbourhoods(hubs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the row range of each neighbourhood, splitting those of high-degree hubs to keep the cost linear."""
    for start, end in pairwise(run_offsets(hubs).tolist()):
        yield from pairwise([*range(start, end, _MAX_NEIGHBOURHOOD_SIZE), end])


def _to_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Encode scores as order-preserving positive 38-bit integers."""
    bits = scores.view(np.int64) >> 26
    return np.where(bits < 0, ~bits, bits + 2**37)


def _search_shard(
    queries: pa.Table, nodes: pa.Table, dimension: int, k: int, beam_width: int
) -> pa.Table:
    """Return the top ``k`` nodes found in one shard for each query."""
    query_ids = [np.zeros(0, np.int64)]
    slots = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    nodes = nodes.sort_by("node")
    if nodes.num_rows:
        vectors = _to_matrix(nodes["vector"].combine_chunks(), dimension)
        adjacency = _build_adjacency_lists(
            Ragged.of_lists(nodes["links"].combine_chunks())
        )
        for batch in queries.to_batches(_QUERIES_PER_STEP):
            query_vectors = _to_matrix(batch["vector"], dimension)
            query_rows, candidate_slots = _greedy_search(
                vectors, adjacency, query_vectors, beam_width
            )
            exact_scores = np.cumsum(
                vectors[candidate_slots] * query_vectors[query_rows], axis=1
            )[:, -1]
            order = np.lexsort((candidate_slots, -exact_scores, query_rows))
            top_indices = order[
                np.arange(len(query_rows)) - query_rows.searchsorted(query_rows) < k
            ]
            query_ids.append(batch["vec_id"].to_numpy()[query_rows[top_indices]])
            slots.append(candidate_slots[top_indices])
            scores.append(exact_scores[top_indices])
    ids = nodes["ids"].take(np.concatenate(slots)).cast(pa.list_(pa.int64()))
    return pa.table(
        {
            "query_id": np.concatenate(query_ids),
            "ids": ids,
            "score": np.concatenate(scores),
        }
    )


def _build_adjacency_lists(links: Ragged) -> pa.ListArray:
    """Return each node's forward and reverse neighbours, plus the next slot to keep the graph connected."""
    num_nodes = len(links.lengths)
    sources = links.owners
    targets = links.values & _SLOT_MASK
    slots = np.arange(num_nodes)
    edges = np.concatenate(
        [
            sources * num_nodes + targets,
            targets * num_nodes + sources,
            slots * num_nodes + (slots + 1) % num_nodes,
        ]
    )
    sources, targets = np.divmod(distinct(edges), num_nodes)
    return Ragged.of_lengths(
        targets, np.bincount(sources, minlength=num_nodes)
    ).to_lists()


def _greedy_search(
    vectors: np.ndarray, adjacency: pa.ListArray, queries: np.ndarray, beam_width: int
) -> tuple:
    """Run a batched best-first search and return the query row and slot of every node in the final beams."""
    num_nodes = len(vectors)
    all_rows = np.arange(len(queries))[:, None]
    visited = np.zeros(len(queries) * num_nodes, bool)
    slots = np.zeros((len(queries), beam_width), np.int64)
    scores = np.full((len(queries), beam_width), -np.inf)
    is_open = np.zeros(slots.shape, bool)
    flat_indices = (
        all_rows * num_nodes
        + np.arange(0, num_nodes, max(num_nodes // _ENTRY_POINTS, 1))
    ).ravel()
    while True:
        visited[flat_indices] = True
        query_rows, candidate_slots = np.divmod(flat_indices, num_nodes)
        offsets = query_rows.searchsorted(np.arange(len(queries) + 1))
        width = np.diff(offsets).max()
        new_slots = np.zeros((len(queries), width), np.int64)
        new_scores = np.full((len(queries), width), -np.inf)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            new_slots[row, : end - start] = candidate_slots[start:end]
            new_scores[row, : end - start] = (
                vectors.take(candidate_slots[start:end], axis=0) @ queries[row]
            )

        scores = np.hstack([scores, new_scores])
        top_indices = (
            all_rows,
            np.argsort(-scores, axis=1, kind="stable")[:, :beam_width],
        )
        slots = np.hstack([slots, new_slots])[top_indices]
        scores = scores[top_indices]
        is_open = np.hstack([is_open, new_scores > -np.inf])[top_indices]
        expand_mask = is_open & (is_open.cumsum(axis=1) <= _EXPANDED_PER_STEP)
        if not expand_mask.any():
            return np.nonzero(scores > -np.inf)[0], slots[scores > -np.inf]
        is_open &= ~expand_mask
        neighbours = Ragged.of_lists(adjacency.take(slots[expand_mask]))
        flat_indices = (
            np.repeat(np.nonzero(expand_mask)[0] * num_nodes, neighbours.lengths)
            + neighbours.values
        )
        flat_indices = distinct(flat_indices[~visited[flat_indices]])


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dimension``."""
    rows = Ragged.of_lists(vectors)
    width = max(rows.lengths.max(initial=0), dimension)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix[:, :dimension]
