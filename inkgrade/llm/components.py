"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, select
from inkgrade.llm.joins import aggregate_for_join
from inkgrade.llm.staging import Materializer


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = aggregate_for_join(
        edges, "high", least="min(low)"
    ).withColumnRenamed("high", "low")
    return select(
        edges.join(min_neighbours, "low", "left"), "high", low="coalesce(least, low)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = edges.join(
        aggregate_for_join(edges, "high", least="min(low)"), "high"
    )
    return select(edges_with_min, high="if(low = least, high, low)", low="least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = aggregate(
        _symmetrize_edges(edges), "node", n="count(*)", least="min(other)"
    )
    return degrees.filter("least < node AND n > 1").count() == 0


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Find the connected components of the graph with edges between ids ``a`` and ``b``.

    Returns ``id`` and ``component``, the minimum id reachable from it. The minimum id of each
    component has no row of its own. The number of iterations is logarithmic in the component size,
    and ``materializer`` materialises each one, including the last. The edges of a high-degree node
    are only aggregated or joined to a single row, so no task has to hold a full adjacency list.
    """
    edges = select(
        input_edges.filter("a != b"), high="greatest(a, b)", low="least(a, b)"
    )
    while True:
        edges = materializer(edges.distinct())
        if _is_star_forest(edges):
            return select(edges, id="high", component="low")
        edges = _small_star(_large_star(edges))
