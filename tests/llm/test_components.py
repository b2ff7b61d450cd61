"""Tests for connected components against a single-machine reference implementation."""

import random

from bidyard.llm.components import connected_components
from bidyard.llm.storage import workspace
from bidyard.runtime import create_local_dataframe
from tests.llm.corpora import find_connected_components


def collect_components(spark, edges, node_type="long"):
    with workspace(spark) as ws:
        components_df = connected_components(
            create_local_dataframe(spark, edges, f"one {node_type}, other {node_type}"),
            ws,
        )
        return sorted(map(tuple, components_df.collect()))


def test_matches_reference_on_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    assert collect_components(spark, edges) == sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )


def test_ignores_null_edges_duplicate_edges_and_self_loops(spark):
    edges = [("b", "a"), ("a", "b"), ("b", "a"), ("c", "c"), ("d", None), (None, None)]
    assert collect_components(spark, edges, "string") == [("b", "a")]


def test_empty_edge_list_returns_no_rows(spark):
    assert collect_components(spark, []) == []
