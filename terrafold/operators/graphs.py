"""Graph problems over things that lie on the map: components, paths and spill levels.

Node ids are cell ids (`grid.cell_id`), so an id tells where its node lies. Each operator cuts its graph along the
Z-curve into blocks of at most `max_rows` rows, solves each block on its own, and passes only what crosses a block's
border to the next step. That graph is much smaller, so its blocks are wider, and its curve is shifted so that they
swallow the old borders. The last step is the one whose graph is a single block.

The number of steps grows with the logarithm of the graph's size, not with the length of any path.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, struct

from terrafold.functions import grid
from terrafold.kernels import graphs
from terrafold.operators.ranks import with_running_totals
from terrafold.operators.skew import force_sort_merge_join
from terrafold.session import materialize, materialize_and_count
from terrafold.tasks import Output, Record, Rows, map_groups

MAX_TASK_ROWS = 1_000_000
NO_NODE = -1
# The golden section of the map's width, whose multiples never fall near each other.
_CURVE_SHIFT = round(grid.AXIS_CELLS * (math.sqrt(5) - 1) / 2)


@dataclass(frozen=True)
class WeightAggregator:
    """A way to combine weights of a SQL `kind`: in numpy, over rows, for two columns, and its neutral weight."""

    kind: str
    ufunc: np.ufunc
    aggregate: Callable[[str], Column]
    of_two: Callable[[Column, Column], Column]
    neutral: float


SUM = WeightAggregator("long", np.add, F.sum, lambda a, b: a + b, 0)
MINIMUM = WeightAggregator("double", np.minimum, F.min, least, math.inf)


def connected_components(
    edges: DataFrame, max_rows: int = MAX_TASK_ROWS, step: int = 0
) -> DataFrame:
    """For edges between nodes `a` and `b`: each `node` and its `component`, the lowest node joined to it."""

    def label(_: Record, rows: Rows) -> Output:
        nodes, ends = np.unique(np.r_[rows["a"], rows["b"]], return_inverse=True)
        yield {
            "node": nodes,
            "component": nodes[
                graphs.component_labels(len(nodes), *ends.reshape(2, -1))
            ],
        }

    edges, rows = materialize_and_count(edges.select("a", "b"))
    labels = _solve_per_block(
        assign_blocks(edges, "a", rows, max_rows, step),
        label,
        "node long, component long",
        rows <= max_rows,
    )
    if rows <= max_rows:
        return labels
    # A node that several blocks have labelled links those labels in the graph of the next step.
    labels = materialize(labels)
    lowest = labels.groupBy("node").agg(F.min("component").alias("lowest"))
    links = labels.join(force_sort_merge_join(lowest), "node").where(
        col("component") != col("lowest")
    )
    merged = connected_components(
        links.select("component", "lowest").toDF("a", "b").distinct(),
        max_rows,
        step + 1,
    )
    joined = lowest.join(
        force_sort_merge_join(merged.withColumnRenamed("node", "lowest")),
        "lowest",
        "left",
    )
    return joined.select("node", coalesce("component", "lowest").alias("component"))


def with_component(
    rows: DataFrame, node: str, edges: DataFrame, max_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Add the `component` of each row's node; a node without edges is its own."""
    labels = connected_components(edges, max_rows).withColumnRenamed("node", node)
    return rows.join(force_sort_merge_join(labels), node, "left").withColumn(
        "component", coalesce("component", node)
    )


def accumulate_paths(
    nodes: DataFrame,
    max_rows: int = MAX_TASK_ROWS,
    total: WeightAggregator = SUM,
    step: int = 0,
) -> DataFrame:
    """Follow `node` to `next`, which is NOWHERE or a listed node, combining each `weight` on the way.

    Gives each node, its next, the `last` node of its path and the `total` weight of all nodes whose path
    reaches it. A cycle is cut after one of its nodes, which becomes the last.
    """
    combine = total.ufunc

    def follow(_: Record, rows: Rows) -> Output:
        # A block is solved twice, and both times its cycles must be cut at the same node.
        order = np.argsort(rows["node"])
        names, next_names, weights = (
            rows[name][order] for name in ("node", "next", "weight")
        )
        successor, found = graphs.find_successors(names, next_names)
        successor = graphs.break_cycles(successor)
        yield {
            "node": names,
            "next": next_names,
            "last": names[graphs.find_terminal_nodes(successor)],
            "total": graphs.accumulate_upstream(successor, weights, combine),
            "leaves": ~found & (next_names != NO_NODE),
        }

    schema = f"node long, next long, last long, total {total.kind}, leaves boolean"
    nodes, rows = materialize_and_count(
        nodes.select("node", "next", col("weight").cast(total.kind))
    )
    # Half of the nodes go where their next one lies. So even a graph of nothing but long edges shrinks by a share.
    place = f"if(next = {NO_NODE} OR xxhash64(node, {step}) < 0, node, next)"
    nodes = assign_blocks(nodes, place, rows, max_rows, step)
    if rows <= max_rows:
        return _solve_per_block(nodes, follow, schema, is_last=True).drop("leaves")

    # In the outer graph, each exit from a block points to where its path ends in the block that it enters. An exit
    # to which no other points has its total already, and just adds that to its target.
    local = materialize(_solve_per_block(nodes, follow, schema))
    targets = local.selectExpr("node AS next", "last AS target")
    exits = materialize(
        local.where("leaves")
        .join(force_sort_merge_join(targets), "next")
        .drop("last", "leaves")
    )
    reached = force_sort_merge_join(exits.selectExpr("target AS node").distinct())
    inner, first = (
        exits.join(reached, "node", how) for how in ("left_semi", "left_anti")
    )
    stops = (
        inner.select("node", "target", "total")
        .union(inner.select("target", lit(NO_NODE), lit(total.neutral)))
        .union(first.select("target", lit(NO_NODE), "total"))
    )
    outer = stops.groupBy("node").agg(
        F.max("target").alias("next"), total.aggregate("total").alias("weight")
    )
    outer = materialize(accumulate_paths(outer, max_rows, total, step + 1).drop("next"))

    # What passes each exit is then fed into the next block, and the blocks are solved again.
    passing = (
        exits.drop("total")
        .join(force_sort_merge_join(outer.where("last != node")), "node")
        .select("next", "total")
    )
    inflow = (
        passing.union(first.select("next", "total"))
        .groupBy("next")
        .agg(total.aggregate("total"))
    )
    fed = nodes.join(
        force_sort_merge_join(inflow.toDF("node", "inflow")), "node", "left"
    )
    weight = total.of_two(col("weight"), coalesce("inflow", lit(total.neutral)))
    ends = exits.join(
        force_sort_merge_join(outer.selectExpr("node AS target", "last AS outer_last")),
        "target",
    )
    return (
        _solve_per_block(fed.withColumn("weight", weight), follow, schema)
        .join(
            force_sort_merge_join(ends.selectExpr("node AS last", "outer_last")),
            "last",
            "left",
        )
        .select("node", "next", coalesce("outer_last", "last").alias("last"), "total")
    )


def compute_spill_levels(
    passes: DataFrame,
    max_rows: int = MAX_TASK_ROWS,
    step: int = 0,
    rows_before: float = math.inf,
) -> DataFrame:
    """For passes between `a` and `b` at a `height`: each `node` and the least `level` on a way to NOWHERE."""
    ends = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    passes, count = materialize_and_count(
        passes.where("a != b").groupBy(*ends).agg(F.min("height").alias("height"))
    )
    outgoing = passes.union(passes.select("b", "a", "height")).where(
        col("a") != NO_NODE
    )
    rows = 2 * count
    if rows <= max_rows:
        return _merge_in_blocks(outgoing, rows, max_rows, step).selectExpr(
            "node", "floor AS level"
        )
    # Blocks stop gaining once the lowest passes mostly lead out of them.
    gaining = rows < 0.75 * rows_before
    merged = (
        _merge_in_blocks(outgoing, rows, max_rows, step)
        if gaining
        else _contract_lowest_edges(outgoing, max_rows)
    )
    merged = materialize(merged)
    # The next step sees only the anchors, with the passes of all nodes that merged into them.
    for end in "ab":
        anchors = force_sort_merge_join(
            merged.select("node", "anchor").toDF(end, "anchor")
        )
        passes = (
            passes.join(anchors, end, "left")
            .withColumn(end, coalesce("anchor", end))
            .drop("anchor")
        )
    outer = compute_spill_levels(passes, max_rows, step + 1, rows).withColumnRenamed(
        "node", "anchor"
    )
    joined = merged.join(force_sort_merge_join(outer), "anchor", "left")
    return joined.select("node", greatest("floor", "level").alias("level"))


def assign_blocks(
    rows: DataFrame,
    place: str,
    total_size: int,
    max_size: int,
    step: int,
    size: str = "1",
) -> DataFrame:
    """Add `block`, which cuts rows into runs of `max_size` along a step's Z-curve through the cell ids in `place`.

    `place` and `size` are SQL expressions, and the sizes add up to `total_size`. A row that spans two runs joins
    the later one. The blocks stay the same however often the result is read.
    """
    if total_size <= max_size:
        return rows.withColumn("block", lit(0))
    numbers = place, f"shiftright({place}, {grid.AXIS_BITS})"
    curve = grid.z_index(
        [
            f"pmod({number} + {step * _CURVE_SHIFT}L, {grid.AXIS_CELLS})"
            for number in numbers
        ]
    )
    order = [col(name) for name in ("curve", *rows.columns)]
    filled = with_running_totals(
        rows.withColumn("curve", curve), order, {"filled": expr(size)}
    )
    return materialize(
        filled.selectExpr(*rows.columns, f"(filled - 1) div {max_size} AS block")
    )


def _solve_per_block(
    rows: DataFrame,
    task: Callable[[Record, Rows], Output],
    schema: str,
    is_last: bool = False,
) -> DataFrame:
    return map_groups(rows, ["block"], task, schema, light=is_last)


def _merge_in_blocks(
    outgoing: DataFrame, rows: int, max_rows: int, step: int
) -> DataFrame:
    """Each node's `anchor` and `floor`, as `merge_basins` gives them. A node that spans blocks stays its own anchor."""

    def merge(_: Record, block: Rows) -> Output:
        nodes, ends = np.unique(
            np.r_[NO_NODE, block["a"], block["b"]], return_inverse=True
        )
        a, b = ends[1:].reshape(2, -1)
        own = np.bincount(a, minlength=len(nodes)) > 0
        anchor, floor = graphs.merge_basins(a, b, block["height"], own, drain=0)
        yield {"node": nodes[own], "anchor": nodes[anchor[own]], "floor": floor[own]}

    blocks = assign_blocks(outgoing, "a", rows, max_rows, step)
    schema = "node long, anchor long, floor double"
    if rows <= max_rows:
        return _solve_per_block(blocks, merge, schema, is_last=True)
    split = (
        blocks.groupBy("a")
        .agg(expr("min(block) < max(block) AS is_split"))
        .where("is_split")
    )
    whole = blocks.join(force_sort_merge_join(split), "a", "left_anti")
    return _solve_per_block(whole, merge, schema).union(
        split.select("a", col("a").alias("anchor"), lit(-math.inf))
    )


def _contract_lowest_edges(outgoing: DataFrame, max_rows: int) -> DataFrame:
    """Merge every node over its lowest pass, wherever that leads, which at least halves the nodes."""
    lowest = outgoing.groupBy(col("a").alias("node")).agg(
        F.min(struct("height", "b")).alias("way")
    )
    lowest = materialize(
        lowest.selectExpr("node", "way.b AS next", "way.height AS floor", "0 AS weight")
    )
    anchors = lowest.selectExpr(
        "node AS last", f"if(next = {NO_NODE}, next, node) AS anchor"
    )
    paths = accumulate_paths(lowest, max_rows).join(
        force_sort_merge_join(anchors), "last"
    )
    return paths.join(
        force_sort_merge_join(lowest.select("node", "floor")), "node"
    ).select("node", "anchor", "floor")
