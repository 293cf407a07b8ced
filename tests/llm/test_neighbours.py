"""Tests for nearest-neighbour graph construction and search, using brute force as the reference."""

import math

import numpy as np
import pytest

from riskframe.llm.neighbours import build_graph, search_graph
from riskframe.runtime import create_local_table
from tests.llm.corpora import add_clashing_columns
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    for query in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query], vector))
            for n, vector in vectors.items()
            if n != query
        }
        nearest = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        yield from ((query, rank, n, scores[n]) for rank, n in enumerate(nearest, 1))


def test_recall_across_shards_with_varying_norms_and_dense_clusters(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 24)) * rng.uniform(0.5, 1.5, (6_000, 1))
    matrix[1:4_000:2] = matrix[0]
    matrix[4_000:4_600] = matrix[2] + rng.normal(size=(600, 24)) * 0.05
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings_df = create_local_table(spark, vectors.items(), EMBEDDING_SCHEMA)
    graph = build_graph(embeddings_df, shard_rows=1_500)
    actual = {
        (q, n): score
        for q, _, n, score in rows(
            search_graph(graph, embeddings_df.filter("vec_id % 100 = 0"))
        )
    }
    expected = {
        (q, n): score
        for q, _, n, score in brute_force_neighbours(vectors, range(0, 6_000, 100), 20)
    }
    assert graph.shards == 3 and len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_refinement_rounds_converge_from_random_edges_to_nearest_neighbours(spark):
    matrix = np.random.default_rng(1).normal(size=(1_500, 8)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(-matrix @ matrix.T, axis=1)[:, 1:11]

    def compute_recall(rounds):
        graph = build_graph(
            create_local_table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA),
            degree=10,
            rounds=rounds,
        )
        return np.mean(
            [
                np.isin(nearest[n], np.array(neighbours) % 2**24)
                for n, neighbours in rows(graph.nodes, "node", "links")
            ]
        )

    assert compute_recall(0) < 0.05 and compute_recall(5) > 0.9


def test_invalid_vectors_are_excluded_and_ties_break_by_smallest_id(spark):
    valid_vectors = {
        -20: [1.0, 0.0],
        3: [1.0, 0.0],
        2: [1.0, 5.0],
        4: [-1.0, -0.0],
        5: [2.0],
        6: [2.0**100, 0.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    records = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = add_clashing_columns(
        create_local_table(spark, records, EMBEDDING_SCHEMA), "vector", "score"
    )
    assert rows(search_graph(build_graph(embeddings_df), embeddings_df)) == list(
        brute_force_neighbours(valid_vectors, sorted(valid_vectors), 20)
    )


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_empty_or_single_vector_graph_returns_no_neighbours(spark, records):
    embeddings_df = create_local_table(spark, records, EMBEDDING_SCHEMA)
    graph = build_graph(embeddings_df)
    assert (
        rows(
            search_graph(
                graph, create_local_table(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
            )
        )
        == []
    )
    assert rows(search_graph(graph, embeddings_df.limit(0))) == []
