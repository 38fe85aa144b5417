"""Bilinear resampling: at points, onto a longitude/latitude grid, and onto a finer zoom level.

A value is defined only where all four surrounding cell centres have data; they may lie in different tiles.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, floor, lit, when

from terrafold.functions import grid
from terrafold.functions.grid import (
    BASE_ZOOM,
    CELL_KEYS,
    EARTH_RADIUS,
    TILE_KEYS,
    TILE_SIZE,
)
from terrafold.kernels.arrays import as_grid, interpolate_bilinear
from terrafold.operators.tiles import (
    CELLS_SCHEMA,
    TILES_SCHEMA,
    PaddedTile,
    map_padded,
    sample_sparse,
)
from terrafold.tasks import Output, Record, Rows, map_cogroups


def interpolate_at_points(
    points: DataFrame, tiles: DataFrame, output_col: str, zoom: int = BASE_ZOOM
) -> DataFrame:
    """Add the interpolated value at x, y as `output_col`, or null where undefined. Input rows must be distinct."""
    in_bounds = grid.in_world_bounds(F.col("x"), F.col("y"))
    positions = grid.col_position(F.col("x"), zoom), grid.row_position(F.col("y"), zoom)
    corners, weight = points, lit(1.0)
    for axis, position in zip(
        CELL_KEYS, (when(in_bounds, position - 0.5) for position in positions)
    ):
        corners = corners.withColumn(
            axis, explode(array(floor(position), floor(position) + 1))
        )
        weight *= 1 - F.abs(position - F.col(axis))
    interpolated = when(count(output_col) == 4, F.sum(weight * F.col(output_col)))
    return (
        sample_sparse(corners, tiles, output_col)
        .groupBy(*points.columns)
        .agg(interpolated.alias(output_col))
    )


def to_lon_lat(
    tiles: DataFrame, cells_per_degree: int, zoom: int = BASE_ZOOM
) -> DataFrame:
    """Reproject tiles onto a geographic grid, returning lon_index, lat_index and z.

    Cell n is centred at (n + 0.5) / cells_per_degree.
    """

    def get_covering_indices(bounds_rad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.sort(np.degrees(bounds_rad)) * cells_per_degree
        indices = np.arange(int(np.floor(low)) - 1, int(np.ceil(high)) + 1)
        return indices, np.radians((indices + 0.5) / cells_per_degree)

    def reproject_tile(tile: PaddedTile) -> Output:
        # Assign each target to the tile containing its north-west source cell, so it is emitted exactly once.
        west = tile.tile_col * TILE_SIZE
        north = tile.tile_row * TILE_SIZE
        extent = np.array([0, TILE_SIZE])
        lon_index, lon = get_covering_indices(
            grid.centre_x(west + extent, zoom) / EARTH_RADIUS
        )
        lat_index, lat = get_covering_indices(
            np.arctan(np.sinh(grid.centre_y(north + extent, zoom) / EARTH_RADIUS))
        )
        cols = grid.col_position(EARTH_RADIUS * lon, zoom) - 0.5 - west
        rows = (
            grid.row_position(EARTH_RADIUS * np.log(np.tan(np.pi / 4 + lat / 2)), zoom)
            - 0.5
            - north
        )
        col_mask, row_mask = (
            (position >= 0) & (position < TILE_SIZE) for position in (cols, rows)
        )
        z = interpolate_bilinear(tile.values[1:, 1:], rows[row_mask], cols[col_mask])
        row, col = np.nonzero(~np.isnan(z))
        yield {
            "lon_index": lon_index[col_mask][col],
            "lat_index": lat_index[row_mask][row],
            "z": z[row, col],
        }

    return map_padded(
        tiles, 1, reproject_tile, "lon_index long, lat_index long, z double"
    )


def fill_from_coarser(
    fine_tiles: DataFrame, coarse_tiles: DataFrame, zoom_gap: int
) -> DataFrame:
    """Fill nodata cells and missing tiles in `fine_tiles` from a layer `zoom_gap` zoom levels lower.

    `filled` and `filled_z` list the flat indices and values of the filled cells. The coarse layer is shuffled
    before it is upsampled.
    """
    if not 0 < zoom_gap <= grid.TILE_BITS:
        raise ValueError(
            f"the coarse layer must be 1 to {grid.TILE_BITS} zooms lower, not {zoom_gap}"
        )
    factor = 1 << zoom_gap
    size = TILE_SIZE >> zoom_gap
    centres = (np.arange(TILE_SIZE) + 0.5) / factor + 0.5

    def split_into_windows(tile: PaddedTile) -> Output:
        for row, col in itertools.product(range(factor), repeat=2):
            window = tile.values[
                row * size : (row + 1) * size + 2, col * size : (col + 1) * size + 2
            ]
            if not np.isnan(window[1:-1, 1:-1]).all():
                key = {
                    "tile_col": tile.tile_col * factor + col,
                    "tile_row": tile.tile_row * factor + row,
                }
                yield {**key, "cells": window}

    def fill_nodata(_: Record, fine_tile: Rows, window: Rows) -> Output:
        cells = as_grid(fine_tile["cells"] if len(fine_tile) else None)
        upsampled = (
            interpolate_bilinear(
                window["cells"].reshape(size + 2, -1), centres, centres
            )
            if len(window)
            else as_grid(None)
        )
        fill_mask = np.isnan(cells) & ~np.isnan(upsampled)
        if len(fine_tile) or fill_mask.any():
            cells[fill_mask] = upsampled[fill_mask]
            yield {
                "cells": cells,
                "filled": np.flatnonzero(fill_mask),
                "filled_z": upsampled[fill_mask],
            }

    windows = map_padded(coarse_tiles, 1, split_into_windows, TILES_SCHEMA)
    schema = f"{CELLS_SCHEMA}, filled array<int>, filled_z array<double>"
    return map_cogroups(
        fine_tiles, windows, TILE_KEYS, fill_nodata, schema, keep=TILE_KEYS
    )
