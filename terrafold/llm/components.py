"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrafold.operators.skew import join_skewed
from terrafold.session import materialize_and_measure


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    The iteration count is logarithmic in the longest path. Adjacency lists are never collected: each iteration
    takes the minimum neighbour with map-side aggregation and joins it back, salting high-degree nodes.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", "true AS moved"
    )
    edges, edge_count, _ = _materialize_edges(edges)
    steps = (_large_star, _small_star)
    unchanged_steps = 0
    while edge_count and unchanged_steps < len(steps):
        lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        edges, edge_count, changed_count = _materialize_edges(steps[0](edges, lowest))
        steps = steps[::-1]
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return edges


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_skewed(
        edges, lowest.toDF("root", "lowest"), ["root"], by=["node"], how="left"
    )
    return joined.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_skewed(edges, lowest, ["node"], by=["root"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int, int]:
    deduplicated = edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
    materialized, metrics = materialize_and_measure(
        deduplicated, size="count(*)", moves="count_if(moved)"
    )
    return materialized.drop("moved"), metrics["size"], metrics["moves"]
