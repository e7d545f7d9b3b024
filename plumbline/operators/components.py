"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no iteration has more
edges than the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.operators.frames import select_columns, union_by_name, aggregate_by
from plumbline.operators.joins import lookup
from plumbline.session import checkpoint_dataframe


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of an undirected two-column edge list to its `root`, the smallest node in its component.

    Root nodes themselves are omitted. Edges with a null endpoint are ignored.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = checkpoint_dataframe(
        select_columns(
            pairs, high="greatest(one, other)", low="least(one, other)"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(
            _attach_smaller_neighbours(_attach_larger_neighbours(edges))
        )
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = aggregate_by(
        endpoints, "node", degree="count(*)", has_smaller="bool_or(is_high)"
    )
    return degrees.filter("has_smaller AND degree > 1").isEmpty()


def _attach_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Large-star step: replace each edge's low endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours = aggregate_by(edges, "high", smallest="min(low)").withColumnRenamed(
        "high", "low"
    )
    return select_columns(
        lookup(edges, min_neighbours, "low"), "high", low="coalesce(smallest, low)"
    )


def _attach_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Small-star step: connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_by(edges, "high", smallest="min(low)")
    neighbour_edges = (
        lookup(edges, min_neighbours, "high")
        .filter("low <> smallest")
        .select("low", "smallest")
    )
    return union_by_name(
        [min_neighbours.toDF("high", "low"), neighbour_edges.toDF("high", "low")]
    ).distinct()
