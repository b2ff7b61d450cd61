"""Connected components of a graph of any size and shape.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges
are redirected to successively smaller nodes until each component is a star, which takes a logarithmic number of
iterations even for a long chain. A node's neighbours are only ever combined with ``min``, which Spark partially
aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.formulas import aliased_columns
from bidyard.llm.storage import Workspace
from bidyard.operators.joins import prepare_for_skew_join


def connected_components(input_edges: DataFrame, ws: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` holds undirected edges between ``one`` and ``other``, which may be of any orderable type. Root
    nodes have no row of their own. Edges with a null endpoint, self-loops and duplicate edges have no effect. Every
    iteration, including the result, is materialised in ``ws``.
    """
    directed = input_edges.filter("one != other").select(
        *aliased_columns(node="greatest(one, other)", root="least(one, other)")
    )
    edges, metrics = ws.measure(directed, moves="count(*)")
    while metrics["moves"]:
        next_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "root")
            .agg(*aliased_columns(moved="bool_or(moved)"))
        )
        edges, metrics = ws.measure(next_edges, moves="count_if(moved)")
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(*aliased_columns(root="node")).agg(
        *aliased_columns(least="min(root)")
    )
    joined = edges.select("node", "root").join(
        prepare_for_skew_join(min_neighbours), "root", "left"
    )
    return joined.select(
        "node",
        *aliased_columns(root="coalesce(least, root)", moved="least IS NOT NULL"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        prepare_for_skew_join(
            edges.groupBy("node").agg(*aliased_columns(least="min(root)"))
        ),
        "node",
    )
    return joined.select(
        *aliased_columns(
            node="IF(root = least, node, root)",
            root="least",
            moved="moved OR root != least",
        )
    )
