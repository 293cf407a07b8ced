"""Tests for connected components (distributed union-find)."""

import random

import pytest

from riskframe.llm.components import connected_components
from riskframe.runtime import create_local_table
from tests.llm.corpora import get_component_ids
from tests.support import rows


def make_shuffled_chain(length):
    nodes = random.Random(1).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (2, None), (3, 4), (4, 3), (3, 4)],
        [(n, n + 1) for n in range(70)] + [(9_999, n) for n in range(1_000, 4_000)],
        make_shuffled_chain(60),
    ],
    ids=[
        "none",
        "loops, nulls and repeats",
        "a rising chain and a star around its largest node",
        "a shuffled chain",
    ],
)
def test_maps_each_node_to_smallest_id_in_component(spark, links):
    valid_edges = [edge for edge in links if None not in edge]
    expected = get_component_ids(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    result_df = connected_components(
        create_local_table(spark, links, "one long, other long")
    ).table
    assert rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
