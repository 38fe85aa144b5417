"""Fixed-radius neighbour queries that run in linear time regardless of point density."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    lag,
    least,
    lit,
    rint,
    struct,
    when,
)

from terrafold.functions import grid
from terrafold.functions.grid import CELL_KEYS, HALF_WORLD
from terrafold.functions.scalars import explode_range
from terrafold.operators.graphs import with_component
from terrafold.operators.skew import SkewedKeys, force_sort_merge_join
from terrafold.session import materialize, materialize_and_count
from terrafold.tasks import spread

_POINTS_PER_SHARE = 50_000
# Size of one point during a sort, including its bucket and strip keys.
_SORTED_POINT_BYTES = 128
_BRUTE_FORCE_MAX_POINTS = 32
_MAX_DEPTH = 24
_BOX_KEYS = ["box_col", "box_row"]
_BOX_PAIR_KEYS = ["a_box_col", "a_box_row", "b_box_col", "b_box_row"]
# Maps each cluster column to its aggregate function and per-point input expression.
_CLUSTER_COLUMNS = {
    "cluster_id": ("min", "point_id"),
    "num_points": ("sum", "1"),
    "min_x": ("min", "x"),
    "max_x": ("max", "x"),
    "min_y": ("min", "y"),
    "max_y": ("max", "y"),
    "max_z": ("max", "z"),
}


def interpolate_idw(
    points: DataFrame, zoom: int, radius_m: float, min_distance_m: float = 0.01
) -> DataFrame:
    """Return num_points and mean z, weighted by 1 / distance**2, per cell with points within `radius_m` of its centre."""
    x, y = col("x"), col("y")
    radius_cells = radius_m / grid.cell_width(zoom) + 1e-6
    # Co-locate nearby points so partial aggregation sums most contributions before the next shuffle. Unlike a
    # repartition, a rebalance lets Spark split a skewed partition across tasks.
    candidates = (
        points.select(x, y, "z")
        .withColumns(grid.point_to_cell(zoom - 4))
        .hint("rebalance", *CELL_KEYS)
    )
    for name, position in zip(
        CELL_KEYS, (grid.col_position(x, zoom) - 0.5, grid.row_position(y, zoom) - 0.5)
    ):
        candidates = candidates.withColumn(
            name,
            explode_range(
                ceil(position - radius_cells), floor(position + radius_cells)
            ),
        )
    distance_sq = _sum_of_squares(
        x - grid.centre_x(col("cell_col"), zoom),
        y - grid.centre_y(col("cell_row"), zoom),
    )
    weight = 1 / greatest(distance_sq, lit(min_distance_m**2))
    mean = least(
        greatest(F.sum(weight * col("z")) / F.sum(weight), F.min("z")), F.max("z")
    )
    return (
        candidates.where(distance_sq <= radius_m**2)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("num_points"), mean.alias("z"))
    )


def find_isolated_points(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Return points with fewer than `min_neighbours` neighbours within `radius_m` in 3D, with their neighbour counts.

    Most points are ruled out within their own spatial bucket by checking adjacent rows in sort order. Excluding
    dense voxels then leaves only a few candidates per voxel, so each point is compared with a bounded number of them.
    """
    points, count = materialize_and_count(points.select("point_id", "x", "y", "z"))
    bucket_sizes = {"x": 4 * radius_m, "y": 4 * radius_m, "z": 16 * radius_m}
    bucket_columns = {
        f"bucket_{axis}": floor(col(axis) / size) for axis, size in bucket_sizes.items()
    }
    bucketed = points.withColumns(bucket_columns)
    salted_keys = [*bucket_columns, "share"]
    skewed_keys = SkewedKeys(bucketed, list(bucket_columns), _POINTS_PER_SHARE)

    salted = spread(
        skewed_keys.deal(bucketed, ["point_id"]),
        salted_keys,
        count * _SORTED_POINT_BYTES,
    )
    candidates = _prefilter_by_sorted_window(
        salted, radius_m, min_neighbours, within=salted_keys
    )
    candidates = _exclude_dense_voxels(
        candidates, radius_m, min_neighbours, within=salted_keys
    ).select(*points.columns)
    if skewed_keys:
        # Each salt value of a skewed bucket leaves its own candidates in a voxel, so filter again across salts.
        candidates = _exclude_dense_voxels(
            candidates, radius_m, min_neighbours, within=[]
        )

    # Replicate each candidate to every bucket that its search radius overlaps.
    for axis, size in bucket_sizes.items():
        bounds = (
            floor((col(axis) + margin) / size) for margin in (-radius_m, radius_m)
        )
        candidates = candidates.withColumn(f"bucket_{axis}", explode_range(*bounds))
    other_points = bucketed.toDF(
        "other_id", "other_x", "other_y", "other_z", *bucket_columns
    )
    return (
        skewed_keys.join(other_points, candidates, by=["other_id"])
        .where(
            _sum_of_squares(
                *(col(axis) - col(f"other_{axis}") for axis in bucket_sizes)
            )
            <= radius_m**2
        )
        .groupBy(*points.columns)
        .agg((F.count("*") - 1).alias("neighbours"))
        .where(col("neighbours") < min_neighbours)
        .select("point_id", col("neighbours").cast("int"), "x", "y", "z")
    )


def cluster_by_distance(
    points: DataFrame, link_m: float, brute_force_limit: int = _BRUTE_FORCE_MAX_POINTS
) -> DataFrame:
    """Return the minimum point_id, size and bounds of each single-linkage cluster at horizontal distance `link_m`.

    Points are binned into boxes small enough that all points in a box are linked, so the graph nodes are boxes.
    """
    points = materialize(points.select("point_id", "x", "y", "z"))
    box_aggs = (
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in _CLUSTER_COLUMNS.items()
    )
    cluster_aggs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _CLUSTER_COLUMNS.items()
    )
    boxes = points.groupBy(grid.cell_id(*_box(link_m, 0).values()).alias("box")).agg(
        *box_aggs
    )
    links = _find_linked_boxes(
        points.select("x", "y").distinct(), link_m, brute_force_limit
    )
    return (
        with_component(boxes, "box", links)
        .groupBy("component")
        .agg(*cluster_aggs)
        .drop("component")
    )


def _sum_of_squares(*lengths: Column) -> Column:
    return sum(length * length for length in lengths)


def _prefilter_by_sorted_window(
    points: DataFrame, radius_m: float, min_neighbours: int, within: Sequence[str]
) -> DataFrame:
    """Keep points with fewer than `min_neighbours` neighbours among the nearby rows of their window partition.

    Each partition is sorted from west to east within strips that are one radius wide and tall.
    """
    strip_keys = (floor(col(axis) / radius_m) for axis in "zy")
    # The sort order has no ties, so the result is deterministic across task retries.
    window = Window.partitionBy(*within).orderBy(*strip_keys, "x", "y", "z", "point_id")
    offsets = (
        offset for offset in range(-min_neighbours, min_neighbours + 1) if offset
    )
    distances_sq = (
        _sum_of_squares(*(col(axis) - lag(axis, offset).over(window) for axis in "xyz"))
        for offset in offsets
    )
    neighbour_count = sum(
        (
            when(distance_sq <= radius_m**2, 1).otherwise(0)
            for distance_sq in distances_sq
        ),
        lit(0),
    )
    return (
        points.withColumn("found", neighbour_count)
        .where(col("found") < min_neighbours)
        .drop("found")
    )


def _exclude_dense_voxels(
    points: DataFrame, radius_m: float, min_neighbours: int, within: Sequence[str]
) -> DataFrame:
    """Drop points that share a voxel (diagonal within `radius_m`) with at least `min_neighbours` others in their group."""
    # Slightly less than radius / sqrt(3). Heights are rounded as doubles because an outlier could overflow an integer.
    voxel_m = radius_m / 1.75
    window = Window.partitionBy(
        *within,
        *(floor(col(axis) / voxel_m) for axis in "xy"),
        rint(col("z") / voxel_m),
    )
    is_dense = (F.count("*").over(window) > min_neighbours) & (
        F.max("z").over(window) - F.min("z").over(window) <= voxel_m
    )
    return points.withColumn("is_full", is_dense).where("NOT is_full").drop("is_full")


def _box(link_m: float, depth: int) -> dict[str, Column]:
    """Return the box keys for x, y. Box width starts just under `link_m` / sqrt(2) and halves at each depth."""
    return {
        name: floor((col(axis) + HALF_WORLD) / (link_m / 1.5) * 2**depth)
        for name, axis in zip(_BOX_KEYS, "xy")
    }


def _find_linked_boxes(
    positions: DataFrame, link_m: float, brute_force_limit: int
) -> DataFrame:
    """Return the box pairs `a`, `b` that have positions within `link_m` of each other.

    Most pairs are resolved by their bounding boxes or one representative position each. If either box has few
    positions, they are compared by brute force. Unresolved pairs of dense boxes are split into quadrants and retested.
    """

    def join_both_sides(pairs: DataFrame, box_data: DataFrame) -> DataFrame:
        for side in "ab":
            renamed = box_data.toDF(*(f"{side}_{name}" for name in box_data.columns))
            pairs = pairs.join(
                force_sort_merge_join(renamed), [f"{side}_{name}" for name in _BOX_KEYS]
            )
        return pairs

    def axis_gap(axis: str) -> Column:
        low = greatest(f"a_min_{axis}", f"b_min_{axis}")
        high = least(f"a_max_{axis}", f"b_max_{axis}")
        return greatest(low - high, lit(0.0))

    is_linked = (
        _sum_of_squares(col("a_x") - col("b_x"), col("a_y") - col("b_y")) <= link_m**2
    )
    bounds = [
        agg_func(axis).alias(f"{prefix}_{axis}")
        for axis in "xy"
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    pairs, links = None, []
    for depth in itertools.count():
        positions = materialize(positions.withColumns(_box(link_m, depth)))
        boxes = positions.groupBy(*_BOX_KEYS).agg(
            F.count("*").alias("n"), F.min(struct("x", "y")).alias("first"), *bounds
        )
        boxes = materialize(boxes.select("*", "first.*").drop("first"))
        pairs = (
            _pair_nearby_boxes(boxes) if pairs is None else _subdivide_box_pairs(pairs)
        )

        candidates = join_both_sides(pairs, boxes).where(
            _sum_of_squares(axis_gap("x"), axis_gap("y")) <= link_m**2
        )
        is_dense = (least("a_n", "b_n") > brute_force_limit) & lit(depth < _MAX_DEPTH)
        classified = candidates.select(
            "a",
            "b",
            *_BOX_PAIR_KEYS,
            is_linked.alias("linked"),
            is_dense.alias("crowded"),
        )
        classified, num_unresolved = materialize_and_count(
            classified, "crowded AND NOT linked"
        )
        brute_force_links = join_both_sides(
            classified.where("NOT linked AND NOT crowded"), positions
        ).where(is_linked)
        links.append(
            classified.where("linked")
            .select("a", "b")
            .union(brute_force_links.select("a", "b"))
            .distinct()
        )
        if not num_unresolved:
            return reduce(DataFrame.union, links)

        # Carry only the unresolved boxes and their positions to the next depth.
        pairs = classified.where("crowded AND NOT linked").select(
            "a", "b", *_BOX_PAIR_KEYS
        )
        pairs = materialize(
            pairs.join(force_sort_merge_join(links[-1]), ["a", "b"], "left_anti")
        )
        unresolved_boxes = (
            pairs.select(*_BOX_PAIR_KEYS[:2])
            .union(pairs.select(*_BOX_PAIR_KEYS[2:]))
            .toDF(*_BOX_KEYS)
            .distinct()
        )
        positions = positions.join(
            force_sort_merge_join(unresolved_boxes), _BOX_KEYS, "left_semi"
        )


def _pair_nearby_boxes(boxes: DataFrame) -> DataFrame:
    """Pair each box with the twelve boxes that have a higher id and are close enough to be linked."""
    pairs = boxes.select(*_BOX_KEYS).toDF(*_BOX_PAIR_KEYS[:2])
    for a_key, b_key in zip(_BOX_PAIR_KEYS[:2], _BOX_PAIR_KEYS[2:]):
        pairs = pairs.withColumn(b_key, explode_range(col(a_key) - 2, col(a_key) + 2))
    box_ids = {
        side: grid.cell_id(col(f"{side}_box_col"), col(f"{side}_box_row"))
        for side in "ab"
    }
    return pairs.withColumns(box_ids).where(col("a") < col("b"))


def _subdivide_box_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each box pair into its sixteen quadrant pairs."""
    for name in _BOX_PAIR_KEYS:
        pairs = pairs.withColumn(name, explode_range(2 * col(name), 2 * col(name) + 1))
    return pairs
