"""Geometry-based ground classification using a slope-based filter (Vosselman 2000).

Terrain, including dikes, has a bounded slope, whereas roofs and tree crowns rise abruptly above it.
Every low point therefore puts an upper bound on the surrounding ground elevation. Points are first aggregated to
the lowest last return per cell, so the cost of the filter does not depend on point density.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from terrafold.functions import grid
from terrafold.functions.scalars import named
from terrafold.kernels.arrays import EIGHT_NEIGHBOURS, shift_grid
from terrafold.operators.heights import with_height_above_ground
from terrafold.operators.tiles import TILES_SCHEMA, PaddedTile, from_cells, map_padded
from terrafold.session import materialize
from terrafold.tasks import Output

ZOOM = 16
MAX_SLOPE = 0.35
TOLERANCE_M = 0.5
PIT_DEPTH_M = 2.0
_SEARCH_RADIUS_CELLS = 16
_SUPPORT_CELLS = 4
_IS_LAST_RETURN = "return_number >= return_count"


def with_height_over_terrain(
    points: DataFrame, from_top: bool = False, once_per_id: bool = True
) -> DataFrame:
    """Add height_m, the height above the maximum possible ground level. Deduplicates on point_id by default.

    The ground level is taken at the bottom of the point's cell or, with `from_top`, at its uphill edge.
    """

    def estimate_terrain(tile: PaddedTile) -> Output:
        min_z = _remove_pits(tile.values)
        surface = _apply_slope_limit(min_z)
        levels = [shift_grid(surface)]
        if from_top:
            # On a slope, a cell's uphill edge is at the elevation where the adjacent bare-ground cell begins.
            bare_ground = np.where(
                shift_grid(min_z, collar=_SEARCH_RADIUS_CELLS) <= surface + TOLERANCE_M,
                surface,
                np.nan,
            )
            levels += [shift_grid(bare_ground, *offset) for offset in EIGHT_NEIGHBOURS]
        yield {"cells": np.fmax.reduce(levels)}

    lowest_return = expr(f"min(z) FILTER (WHERE {_IS_LAST_RETURN}) AS z")
    min_z_cells = points.groupBy(*named(grid.point_to_cell(ZOOM))).agg(lowest_return)
    min_z_tiles = materialize(from_cells(min_z_cells, "z"))
    tiles = map_padded(
        min_z_tiles,
        _SUPPORT_CELLS + _SEARCH_RADIUS_CELLS + 1,
        estimate_terrain,
        TILES_SCHEMA,
    )
    return with_height_above_ground(
        points.dropDuplicates(["point_id"]) if once_per_id else points, tiles, ZOOM
    ).drop("ground_z")


def classify_ground(points: DataFrame) -> DataFrame:
    """Deduplicate valid points on point_id and add is_ground, based on position, height and return number."""
    is_ground = expr(
        f"({_IS_LAST_RETURN} AND height_m BETWEEN -{PIT_DEPTH_M}D AND {TOLERANCE_M}D) IS TRUE"
    )
    return (
        with_height_over_terrain(points, from_top=True)
        .withColumn("is_ground", is_ground)
        .drop("height_m")
    )


def _remove_pits(padded: np.ndarray) -> np.ndarray:
    """Mask returns far below all their neighbours. These outliers are noise and would lower the ground estimate."""
    min_z = shift_grid(padded, collar=_SUPPORT_CELLS)
    neighbour_min = np.full(min_z.shape, np.nan)
    for offset in itertools.product(
        range(-_SUPPORT_CELLS, _SUPPORT_CELLS + 1), repeat=2
    ):
        if any(offset):
            np.fmin(
                neighbour_min,
                shift_grid(padded, *offset, collar=_SUPPORT_CELLS),
                out=neighbour_min,
            )
    return np.where(min_z < neighbour_min - PIT_DEPTH_M, np.nan, min_z)


def _apply_slope_limit(surface: np.ndarray) -> np.ndarray:
    """Return the highest slope-limited surface at or below the input. Each iteration consumes one cell of padding."""
    max_rise = MAX_SLOPE * grid.cell_width(ZOOM)
    for _ in range(_SEARCH_RADIUS_CELLS):
        capped = shift_grid(surface).copy()
        for offset in EIGHT_NEIGHBOURS:
            np.fmin(
                capped,
                shift_grid(surface, *offset) + max_rise * np.hypot(*offset),
                out=capped,
            )
        surface = capped
    return surface
