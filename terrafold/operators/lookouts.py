"""Visibility analysis for a set of observers: viewsheds, dike visibility and intervisibility."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    when,
)

from terrafold.functions import grid, projection
from terrafold.functions.grid import (
    BASE_ZOOM,
    CELL_KEYS,
    TILE_KEYS,
    TILE_CELLS,
    TILE_SIZE,
)
from terrafold.functions.scalars import named
from terrafold.kernels.arrays import to_global_cell_columns, scatter
from terrafold.operators import squares
from terrafold.operators.boxes import BOX_COLUMNS, crop_to_tiles
from terrafold.operators.sightlines import (
    CELL_WIDTH,
    OBSERVER_COLUMNS,
    with_bounding_box,
    horizontal_distance,
    radius_in_cells,
    trace_sightlines,
    views,
)
from terrafold.operators.skew import SkewedKeys, force_sort_merge_join
from terrafold.operators.squares import SQUARE_KEYS
from terrafold.operators.tiles import CELLS_SCHEMA, sample_sparse
from terrafold.session import materialize, materialize_and_measure
from terrafold.tasks import Output, Record, Rows, map_groups, spread

DEFAULT_HEIGHT_M = 1.5
MAX_LATITUDE = 85.0
SQUARES_PER_TASK = 100_000
_NEIGHBOURS_PER_SALT_BUCKET = 250
# Memory per hidden cell of a merged viewshed, across a sort and both aggregation hash tables, which grow by doubling.
_HIDDEN_CELL_BYTES = 400


def place(viewers: DataFrame, tiles: DataFrame, zoom: int = BASE_ZOOM) -> DataFrame:
    """Locate viewers with lon, lat and height_m on a layer, adding x, y, cell keys, ground_z, eye_z and status.

    The status is no_position, no_tile, nodata or placed.
    """
    has_position = (F.abs("lon") < 180) & (F.abs("lat") <= MAX_LATITUDE)
    x = projection.mercator_x(col("lon"))
    y = projection.mercator_y(col("lat"))
    located = viewers.withColumns(
        {"x": when(has_position, x), "y": when(has_position, y)}
    ).withColumns(grid.point_to_cell(zoom))
    status = (
        when(col("x").isNull(), "no_position")
        .when(~col("has_tile"), "no_tile")
        .when(col("ground_z").isNull(), "nodata")
        .otherwise("placed")
    )
    eye_z = col("ground_z") + coalesce("height_m", lit(DEFAULT_HEIGHT_M))
    return (
        sample_sparse(located, tiles, "ground_z")
        .withColumns({"status": status, "eye_z": eye_z})
        .drop("has_tile")
    )


def locate_observers(viewers: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the viewers located on a data cell as observers: viewer_id, eye_col, eye_row, eye_z, range_m."""
    located = place(viewers, tiles).where(col("eye_z").isNotNull())
    return located.select("viewer_id", *CELL_KEYS, "eye_z", "range_m").toDF(
        "viewer_id", *OBSERVER_COLUMNS, "range_m"
    )


def compute_viewshed_sizes(observers: DataFrame, tiles: DataFrame) -> DataFrame:
    """Count each observer's target cells, visible cells, and visible cells whose sightline crosses nodata."""
    count_exprs = _cell_counts(
        target_cells="targets",
        visible_cells="visible",
        doubtful_cells="visible & doubtful",
    )
    return views(observers, tiles).groupBy("viewer_id").agg(*count_exprs)


def count_observers_per_cell(
    viewsheds: DataFrame, squares_per_task: int = SQUARES_PER_TASK
) -> DataFrame:
    """For each cell in range of any observer, count the observers in range (in_range) and those that see it (seen_by).

    Each tile is aggregated in one task, except for skewed tiles with many observers, which are salted across several.
    """

    def count_observers(tile: Record, rows: Rows) -> Output:
        in_range = np.bincount(squares.places(rows, "targets"), minlength=TILE_CELLS)
        seen_by = np.bincount(squares.places(rows, "visible"), minlength=TILE_CELLS)
        indices = np.flatnonzero(in_range)
        cells = to_global_cell_columns(tile, *np.divmod(indices, TILE_SIZE))
        yield {**cells, "in_range": in_range[indices], "seen_by": seen_by[indices]}

    schema = "cell_col long, cell_row long, in_range long, seen_by long"
    keyed_by_tile = squares.with_tile(
        viewsheds.select("viewer_id", *SQUARE_KEYS, "targets", "visible")
    )
    skewed_keys = SkewedKeys(keyed_by_tile, TILE_KEYS, squares_per_task)
    regular_rows, skewed_rows = skewed_keys.split(keyed_by_tile)
    counts = map_groups(regular_rows, TILE_KEYS, count_observers, schema)
    if not skewed_keys:
        return counts
    partial_counts = map_groups(
        skewed_keys.deal(skewed_rows, ["viewer_id"]),
        [*TILE_KEYS, "share"],
        count_observers,
        schema,
    )
    return counts.union(partial_counts.groupBy(*CELL_KEYS).sum("in_range", "seen_by"))


def union_viewsheds(viewsheds: DataFrame) -> DataFrame:
    """Return tiles with 1 in cells visible to any observer, 0 in other target cells, and nodata elsewhere."""

    def rasterize(_: Record, rows: Rows) -> Output:
        cells = scatter(squares.places(rows, "targets"), 0.0)
        cells[squares.places(rows, "visible")] = 1.0
        yield {"cells": cells}

    merged = viewsheds.groupBy(*SQUARE_KEYS).agg(
        *(bit_or(mask).alias(mask) for mask in ("targets", "visible"))
    )
    return map_groups(
        squares.with_tile(merged), TILE_KEYS, rasterize, CELLS_SCHEMA, keep=TILE_KEYS
    )


def compute_min_visible_heights(
    observers: DataFrame, tiles: DataFrame, squares_per_task: int = SQUARES_PER_TASK
) -> DataFrame:
    """Return ground_z and seen_at_z, the minimum visible altitude, for each target hidden from all observers.

    Viewsheds of nearby observers are merged first, so no heights are shuffled for cells that one of them sees. Rows
    are then partitioned by square before being exploded into cells, unless their tile is skewed.
    """

    def aggregate_min_heights(df: DataFrame) -> DataFrame:
        visible_masks = df.groupBy(*SQUARE_KEYS).agg(bit_or("visible").alias("seen"))
        with_hidden = df.where("(targets & ~visible) != 0")
        with_blind_spots = with_hidden.join(
            force_sort_merge_join(visible_masks), SQUARE_KEYS
        ).where("(targets & ~seen) != 0")
        # A hidden target's array index is the number of hidden targets at lower bits.
        index = expr("bit_count(targets & ~visible & ~shiftleft(-1L, bit))")
        ground_z, seen_at_z = (
            F.min(col(name)[index]) for name in ("hidden_z", "seen_at_z")
        )
        cells = squares.explode_mask(with_blind_spots, "targets & ~seen").groupBy(
            *SQUARE_KEYS, *CELL_KEYS
        )
        return cells.agg(ground_z.alias("ground_z"), seen_at_z.alias("seen_at_z")).drop(
            *SQUARE_KEYS
        )

    hidden_count = "coalesce(sum(bit_count(targets & ~visible)), 0)"
    viewsheds, metrics = materialize_and_measure(
        views(observers, tiles, heights=True, united=True), hidden=hidden_count
    )
    keyed_by_tile = squares.with_tile(viewsheds)
    skewed_keys = SkewedKeys(keyed_by_tile, TILE_KEYS, squares_per_task)
    regular_rows, skewed_rows = skewed_keys.split(keyed_by_tile)
    heights = aggregate_min_heights(
        spread(regular_rows, SQUARE_KEYS, metrics["hidden"] * _HIDDEN_CELL_BYTES)
    )
    return heights.union(aggregate_min_heights(skewed_rows)) if skewed_keys else heights


def compare_viewsheds(
    viewers: DataFrame, old_tiles: DataFrame, new_tiles: DataFrame
) -> DataFrame:
    """For each viewer located on both layers, count the common targets that kept, gained, lost or never had visibility."""
    new_eye_heights = locate_observers(viewers, new_tiles).select(
        "viewer_id", col("eye_z").alias("new_eye_z")
    )
    common_observers = materialize(
        locate_observers(viewers, old_tiles).join(
            force_sort_merge_join(new_eye_heights), "viewer_id"
        )
    )
    old_viewsheds = views(common_observers, old_tiles).withColumnsRenamed(
        {"targets": "old_targets", "visible": "was_visible"}
    )
    new_viewsheds = views(
        common_observers.withColumn("eye_z", col("new_eye_z")), new_tiles
    )
    count_exprs = _cell_counts(
        kept_cells="shared & was_visible & visible",
        gained_cells="shared & ~was_visible & visible",
        lost_cells="shared & was_visible & ~visible",
        hidden_cells="shared & ~was_visible & ~visible",
    )
    joined = old_viewsheds.join(
        force_sort_merge_join(new_viewsheds), ["viewer_id", *SQUARE_KEYS]
    )
    return (
        joined.withColumn("shared", expr("old_targets & targets"))
        .groupBy("viewer_id")
        .agg(*count_exprs)
    )


def compute_intervisibility(
    observers: DataFrame, tiles: DataFrame, max_distance_m: float
) -> DataFrame:
    """Return the distance and mutual visibility of each pair of observers at most `max_distance_m` apart.

    Observers are bucketed into zones of that width and joined only within the same or adjacent zones.
    """
    zone_size = int(max_distance_m / CELL_WIDTH) + 1
    zone_keys = {
        "zone_col": expr(f"eye_col DIV {zone_size}"),
        "zone_row": expr(f"eye_row DIV {zone_size}"),
    }
    observers = materialize(
        observers.select("viewer_id", *OBSERVER_COLUMNS, *named(zone_keys))
    )
    targets = observers.toDF("viewer_b", *CELL_KEYS, "z", *zone_keys)
    sources = observers.withColumnRenamed("viewer_id", "viewer_a")
    for name in zone_keys:
        sources = sources.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    pairs = SkewedKeys(targets, list(zone_keys), _NEIGHBOURS_PER_SALT_BUCKET).join(
        targets, sources, by=["viewer_b"]
    )
    pairs_in_range = pairs.where(
        (col("viewer_a") < col("viewer_b")) & (horizontal_distance() <= max_distance_m)
    )
    sightlines = trace_sightlines(pairs_in_range.drop(*zone_keys, "share"), tiles)
    return sightlines.select(
        "viewer_a", "viewer_b", horizontal_distance().alias("distance_m"), "visible"
    )


def compute_dike_visibility(
    dikes: DataFrame, observers: DataFrame, tiles: DataFrame
) -> DataFrame:
    """For each valid dike, count the data cells under its vertices, the visible ones, and the observers that see any."""
    vertices = dikes.select("dike_id", inline("crest")).select(
        "dike_id", *named(grid.point_to_cell(BASE_ZOOM))
    )
    crests = materialize(
        sample_sparse(vertices.distinct(), tiles, "z").drop("has_tile")
    )
    targets = (
        crests.select(*CELL_KEYS, "z")
        .dropna()
        .distinct()
        .withColumns(grid.cell_to_tile())
    )
    observer_boxes = with_bounding_box(
        observers.select("*", radius_in_cells()), col("reach")
    )
    nearby_observers = crop_to_tiles(
        observer_boxes, targets.select(*TILE_KEYS).distinct()
    ).drop(*BOX_COLUMNS)
    candidates = SkewedKeys(targets, TILE_KEYS, _NEIGHBOURS_PER_SALT_BUCKET).join(
        targets, nearby_observers, by=CELL_KEYS
    )
    sightlines = candidates.where(horizontal_distance() <= col("range_m")).select(
        "viewer_id", *OBSERVER_COLUMNS, *CELL_KEYS, "z"
    )
    visible_cells = (
        trace_sightlines(sightlines, tiles)
        .where("visible")
        .select("viewer_id", *CELL_KEYS)
    )
    cell_id = grid.cell_id(col("cell_col"), col("cell_row"))
    return (
        crests.join(force_sort_merge_join(visible_cells), CELL_KEYS, "left")
        .groupBy("dike_id")
        .agg(
            count_distinct(when(col("z").isNotNull(), cell_id)).alias("crest_cells"),
            count_distinct(when(col("viewer_id").isNotNull(), cell_id)).alias(
                "watched_cells"
            ),
            count_distinct("viewer_id").alias("watchers"),
        )
    )


def _cell_counts(**masks: str) -> list[Column]:
    """Build aggregates that count the cells set in each bitmask, given as a SQL expression."""
    return [expr(f"sum(bit_count({mask})) AS {name}") for name, mask in masks.items()]
