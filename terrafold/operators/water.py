"""Hydro-flattening: flat surfaces for ponds, and monotonically descending surfaces for rivers.

Water absorbs the laser, so it appears as voids in an elevation layer. Nodata counts as a void only if it lies
between data cells along its row or column; otherwise it is the unsurveyed margin. A void is classified as water
unless it is a small dropout or has more cells with ground returns than with water returns.

A long, narrow water body is a river. It drains to its lowest bank and is split into reaches along its course; a pond
is a single reach. The level of a reach is the median of its water returns, capped by its lowest bank and by every
reach upstream.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    hypot,
    inline,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from terrafold.functions import grid
from terrafold.functions.grid import (
    BASE_ZOOM,
    CELL_KEYS,
    TILE_KEYS,
    TILE_CELLS,
    TILE_SIZE,
)
from terrafold.functions.scalars import finite_or_null, named
from terrafold.kernels.arrays import as_grid, shift_grid
from terrafold.operators import rivers
from terrafold.operators.graphs import MAX_TASK_ROWS
from terrafold.operators.points import GROUND, WATER
from terrafold.operators.ranks import compute_quantiles
from terrafold.operators.regions import (
    PIECE_SCHEMA,
    TileComponents,
    stack_edge_neighbours,
    assign_regions,
)
from terrafold.operators.skew import join_skewed, force_sort_merge_join
from terrafold.operators.tiles import PaddedTile, map_padded_with
from terrafold.session import materialize
from terrafold.tasks import Output, Record, Rows, map_rows

MIN_AREA_M2 = 50.0
MIN_RIVER_LENGTH_M = 100.0
MIN_RIVER_ELONGATION = 4.0
# A river's outlet is where it leaves the survey area, unless a bank elsewhere is lower by more than this.
OUTLET_TOLERANCE_M = 0.5
_MIN_RETURNS = 3


def compute_water_surfaces(
    tiles: DataFrame, points: DataFrame, max_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return cell_col, cell_row, body_id, kind (pond or river) and z for every nodata cell classified as water."""
    z = f"lower_z + (upper_z - lower_z) * (steps % {rivers.REACH_STEPS}) / {rivers.REACH_STEPS}"
    return _compute_water_levels(tiles, points, max_rows).selectExpr(
        *CELL_KEYS, "body_id", "kind", f"{z} AS z"
    )


def compute_river_profiles(tiles: DataFrame, points: DataFrame) -> DataFrame:
    """Return each river reach's steps to the outlet, centroid, area, level at both ends, and minimum freeboard."""
    river_cells = _compute_water_levels(tiles, points, MAX_TASK_ROWS).where(
        "kind = 'river'"
    )
    return river_cells.groupBy(
        "body_id", col("reach").alias("reach_id"), "upper_z", "lower_z"
    ).agg(
        F.min("steps").alias("steps_to_outlet"),
        grid.centre_x(avg("cell_col"), BASE_ZOOM).alias("x"),
        grid.centre_y(avg("cell_row"), BASE_ZOOM).alias("y"),
        (count("*") * grid.cell_width(BASE_ZOOM) ** 2).alias("area_m2"),
        F.min(col("bank_z") - col("upper_z")).alias("freeboard_m"),
    )


def _compute_water_levels(
    tiles: DataFrame, points: DataFrame, max_rows: int
) -> DataFrame:
    """Return every water cell with its water body, its reach, and the levels at both ends of that reach."""
    voids = _extract_void_cells(tiles, points, max_rows)
    water_cells = join_skewed(
        voids, _classify_water_bodies(voids), ["body_id"], by=CELL_KEYS
    )
    river_cells = water_cells.where("kind = 'river'")
    pond_cells = water_cells.where("kind = 'pond'")
    is_outlet = grid.cell_id(*map(col, CELL_KEYS)) == col("outlet")
    river_reaches = materialize(
        rivers.assign_reaches(river_cells.withColumn("is_outlet", is_outlet), max_rows)
    )
    pond_reaches = pond_cells.withColumns({"steps": lit(0), "reach": col("body_id")})
    water_cells = river_cells.join(
        force_sort_merge_join(river_reaches.drop("toward")), CELL_KEYS
    ).unionByName(pond_reaches)
    water_cells = materialize(
        water_cells.select(
            *CELL_KEYS, "body_id", "kind", "reach", "steps", "bank_z", "water_z"
        )
    )

    return join_skewed(
        water_cells,
        rivers.enforce_monotonic_levels(
            river_reaches, _compute_max_levels(water_cells), max_rows
        ),
        ["reach"],
        by=CELL_KEYS,
    )


def _compute_data_spans(tiles: DataFrame) -> DataFrame:
    """For each tile and `line` (a cell row or column), find that line's first and last data cell in the whole layer."""

    def compute_tile_spans(tile: Record) -> Output:
        is_data = ~np.isnan(as_grid(tile.cells))
        axes = (True, is_data, tile.tile_row, tile.tile_col), (
            False,
            is_data.T,
            tile.tile_col,
            tile.tile_row,
        )
        for is_row, lines, band, tile_index in axes:
            line = np.flatnonzero(lines.any(axis=1))
            first = tile_index * TILE_SIZE + lines[line].argmax(axis=1)
            last = (tile_index + 1) * TILE_SIZE - 1 - lines[line, ::-1].argmax(axis=1)
            yield {
                "is_row": is_row,
                "band": band,
                "line": line,
                "first": first,
                "last": last,
            }

    tile_spans = map_rows(
        tiles,
        compute_tile_spans,
        "is_row boolean, band long, line int, first long, last long",
    )
    agg_exprs = F.min("first").alias("first"), F.max("last").alias("last")
    spans = tile_spans.groupBy("is_row", "band", "line").agg(*agg_exprs)
    bands = tiles.selectExpr(
        *TILE_KEYS, "stack(2, true, tile_row, false, tile_col) AS (is_row, band)"
    )
    return bands.join(force_sort_merge_join(spans), ["is_row", "band"])


def _mask_within_data_spans(tile: PaddedTile, spans: Rows) -> np.ndarray:
    """Return a mask of the tile's cells that lie within its spans from `_compute_data_spans`."""
    mask = np.zeros((TILE_SIZE, TILE_SIZE), bool)
    for on_axis, lines, tile_index in (
        (spans["is_row"], mask, tile.tile_col),
        (~spans["is_row"], mask.T, tile.tile_row),
    ):
        coords = tile_index * TILE_SIZE + np.arange(TILE_SIZE)
        first = spans["first"][on_axis, None]
        last = spans["last"][on_axis, None]
        lines[spans["line"][on_axis]] |= (first <= coords) & (coords <= last)
    return mask


def _extract_void_cells(
    tiles: DataFrame, points: DataFrame, max_rows: int
) -> DataFrame:
    """Return each void cell with its offset in the void, lowest bank, returns, and whether it adjoins the margin."""

    def label_components(tile: PaddedTile, spans: Rows) -> Output:
        in_spans = _mask_within_data_spans(tile, spans)
        if pieces := TileComponents(tile, np.isnan(shift_grid(tile.values)) & in_spans):
            is_surveyed = tile.stored & np.pad(in_spans, 1, constant_values=True)
            cell_attributes = {
                "place": np.arange(TILE_CELLS),
                "bank_z": np.fmin.reduce(stack_edge_neighbours(tile.values)),
                "at_margin": ~stack_edge_neighbours(is_surveyed).all(axis=0),
            }
            yield pieces.columns() | {
                name: pieces.split(values) for name, values in cell_attributes.items()
            }

    is_water = col("class_code") == WATER
    returns = (
        points.where(is_water | (col("class_code") == GROUND))
        .groupBy(*named(grid.point_to_cell(BASE_ZOOM)))
        .agg(
            F.min(when(is_water, col("z"))).alias("water_z"),
            bool_or(~is_water).alias("has_ground"),
        )
    )
    origin = grid.unpack_cell_id("body_id")
    schema = f"{PIECE_SCHEMA}, place array<int>, bank_z array<double>, at_margin array<boolean>"
    cells = (
        assign_regions(
            map_padded_with(
                tiles, 1, _compute_data_spans(tiles), label_components, schema
            ),
            max_rows,
        )
        .select(
            col("region").alias("body_id"),
            *TILE_KEYS,
            inline(arrays_zip("place", "bank_z", "at_margin")),
        )
        .select(
            "body_id",
            "at_margin",
            *named(grid.flat_index_to_cell()),
            finite_or_null(col("bank_z")).alias("bank_z"),
        )
        .withColumns(
            {
                "east": col("cell_col") - origin["cell_col"],
                "south": col("cell_row") - origin["cell_row"],
            }
        )
    )
    return materialize(cells.join(force_sort_merge_join(returns), CELL_KEYS, "left"))


def _classify_water_bodies(cells: DataFrame) -> DataFrame:
    """Return body_id, kind and the `outlet` cell id of each void that is water and has a bank or enough returns."""
    width = grid.cell_width(BASE_ZOOM)
    var_east = var_pop("east")
    var_south = var_pop("south")
    covariance = covar_pop("east", "south")
    # A uniform bar of length L has variance L^2 / 12 along its axis.
    length = width * sqrt(
        6 * (var_east + var_south + hypot(var_east - var_south, 2 * covariance))
    )
    area = count("*") * width**2
    is_river = (length >= MIN_RIVER_LENGTH_M) & (
        length * length >= MIN_RIVER_ELONGATION * area
    )
    has_level = (count("bank_z") > 0) | (count("water_z") >= _MIN_RETURNS)
    is_water = (
        (area >= MIN_AREA_M2) & (count("water_z") >= count_if("has_ground")) & has_level
    )
    adjusted_bank_z = coalesce(
        col("bank_z") - OUTLET_TOLERANCE_M * col("at_margin").cast("int"), lit(np.inf)
    )
    voids = cells.groupBy("body_id").agg(
        is_water.alias("is_water"),
        when(is_river, "river").otherwise("pond").alias("kind"),
        F.min(
            struct(adjusted_bank_z, grid.cell_id(*map(col, CELL_KEYS)).alias("cell"))
        )["cell"].alias("outlet"),
    )
    return voids.where("is_water").drop("is_water")


def _compute_max_levels(water_cells: DataFrame) -> DataFrame:
    """Compute each reach's maximum water level (`cap`) from its own banks and returns.

    A reach with too few returns uses its lowest bank minus the mean freeboard of the other reaches in its water body.
    If it has no bank either, its level is determined by the reaches upstream.
    """
    returns = water_cells.select(
        "reach", col("water_z").alias("value"), lit(1).alias("weight")
    ).dropna()
    medians = compute_quantiles(returns, ["reach"], [1], parts=2).where(
        col("total") >= _MIN_RETURNS
    )
    agg_exprs = F.min("bank_z").alias("bank_z"), F.max(
        greatest("bank_z", "water_z")
    ).alias("top_z")
    reaches = water_cells.groupBy("body_id", "reach").agg(*agg_exprs)
    reaches = materialize(reaches.join(force_sort_merge_join(medians), "reach", "left"))
    freeboard = greatest(avg(col("bank_z") - col("value")), lit(0.0))
    bodies = reaches.groupBy("body_id").agg(
        freeboard.alias("freeboard"), F.max("top_z").alias("highest_z")
    )
    max_level = least(
        "bank_z", coalesce("value", col("bank_z") - col("freeboard"), "highest_z")
    )
    return join_skewed(reaches, bodies, ["body_id"], by=["reach"]).select(
        "reach", max_level.alias("cap")
    )
