"""Cell-level analysis of an elevation layer: slope, hillshade, elevation change and tile seam discontinuities."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    lit,
    transform,
    try_divide,
    zip_with,
)

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, TILE_KEYS, TILE_BYTES, TILE_SIZE
from terrafold.functions.scalars import is_finite
from terrafold.kernels.arrays import as_grid, blocks, to_global_cell_columns, shift_grid
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.tiles import TILES_SCHEMA, PaddedTile, crop_sql, map_padded
from terrafold.tasks import Output, Record, Rows, map_cogroups, map_rows


def gradient(padded: np.ndarray, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eastward and northward gradients (rise per metre) using Horn's method.

    The result is NaN unless the cell and all eight neighbours have data.
    """
    (a, b, c), (d, e, f), (g, h, i) = (
        [shift_grid(padded, row, col) for col in (-1, 0, 1)] for row in (-1, 0, 1)
    )
    run = np.where(np.isnan(e + b + d + f + h), np.nan, 8 * grid.cell_width(zoom))
    return ((c + 2 * f + i) - (a + 2 * d + g)) / run, (
        (a + 2 * b + c) - (g + 2 * h + i)
    ) / run


def compute_slope_and_aspect(tiles: DataFrame, zoom: int = BASE_ZOOM) -> DataFrame:
    """Compute slope_deg and aspect_deg (downhill compass bearing, null if flat) for each cell with a gradient."""

    def compute_tile_slope_and_aspect(tile: PaddedTile) -> Output:
        dz_dx, dz_dy = gradient(tile.values, zoom)
        rows, cols = np.nonzero(~np.isnan(dz_dx))
        dz_dx = dz_dx[rows, cols]
        dz_dy = dz_dy[rows, cols]
        magnitude = np.sqrt(dz_dx**2 + dz_dy**2)
        bearing = (np.degrees(np.arctan2(dz_dx, dz_dy)) + 180) % 360
        yield {
            **to_global_cell_columns(tile, rows, cols),
            "slope_deg": np.degrees(np.arctan(magnitude)),
            "aspect_deg": np.ma.masked_where((dz_dx == 0) & (dz_dy == 0), bearing),
        }

    return map_padded(
        tiles,
        1,
        compute_tile_slope_and_aspect,
        "cell_col long, cell_row long, slope_deg double, aspect_deg double",
    )


def hillshade(
    tiles: DataFrame,
    zoom: int = BASE_ZOOM,
    azimuth: float = 315.0,
    altitude: float = 45.0,
) -> DataFrame:
    """Compute hillshade tiles with whole-number values from 0 to 255, or nodata where the gradient is undefined.

    `azimuth` and `altitude` give the direction of the light source in degrees.
    """
    light_z = math.sin(math.radians(altitude))
    light_horizontal = math.cos(math.radians(altitude))
    light_x = light_horizontal * math.sin(math.radians(azimuth))
    light_y = light_horizontal * math.cos(math.radians(azimuth))

    def shade_tile(tile: PaddedTile) -> Output:
        dz_dx, dz_dy = gradient(tile.values, zoom)
        illumination = (light_z - dz_dx * light_x - dz_dy * light_y) / np.sqrt(
            1 + dz_dx**2 + dz_dy**2
        )
        yield {"cells": np.floor(255 * np.maximum(illumination, 0) + 0.5)}

    return map_padded(tiles, 1, shade_tile, TILES_SCHEMA)


def compute_change_volumes(
    old: DataFrame,
    new: DataFrame,
    threshold_m: float,
    zoom: int = BASE_ZOOM,
    new_count: int | None = None,
) -> DataFrame:
    """Compute the mean elevation change and cut/fill statistics for each tile in either layer.

    The raised and lowered cell counts and volumes include only changes larger than `threshold_m`.

    Both layers are counted first. If `new` is expensive to compute, pass its approximate tile count as `new_count`.
    """
    cell_area = grid.cell_width(zoom) ** 2

    def compare_tiles(_: Record, before: Rows, after: Rows) -> Output:
        change = (
            as_grid(after["cells"]) - as_grid(before["cells"])
            if len(before) and len(after)
            else np.empty(0)
        )
        change = change[~np.isnan(change)]
        raised = change[change > threshold_m]
        lowered = -change[change < -threshold_m]
        yield {
            "compared_cells": len(change),
            "mean_change": change.mean() if len(change) else None,
            "raised_cells": len(raised),
            "lowered_cells": len(lowered),
            "fill_m3": raised.sum() * cell_area,
            "cut_m3": lowered.sum() * cell_area,
        }

    schema = "compared_cells long, mean_change double, raised_cells long, lowered_cells long, fill_m3 double, cut_m3 double"
    tile_count = old.count() + (new.count() if new_count is None else new_count)
    return map_cogroups(
        old,
        new,
        TILE_KEYS,
        compare_tiles,
        schema,
        keep=TILE_KEYS,
        size=tile_count * TILE_BYTES,
    )


def measure_seam_discontinuities(tiles: DataFrame, threshold_m: float) -> DataFrame:
    """Measure elevation differences across each east or south edge shared by two stored tiles.

    Only the edge cells are shuffled.
    """
    full_range = range(TILE_SIZE)
    first = range(1)
    last = range(TILE_SIZE - 1, TILE_SIZE)

    def extract_edges(edge_range: range, output_col: str) -> DataFrame:
        sides_sql = f"stack(2, 'east', {crop_sql(full_range, edge_range)}, 'south', {crop_sql(edge_range, full_range)}) AS (side, {output_col})"
        return tiles.selectExpr(*TILE_KEYS, sides_sql)

    tile_edges = extract_edges(last, "own")
    neighbour_edges = extract_edges(first, "facing").selectExpr(
        "tile_col - int(side = 'east') AS tile_col",
        "tile_row - int(side = 'south') AS tile_row",
        "side",
        "facing",
    )
    diffs = F.filter(
        zip_with("facing", "own", lambda neighbour_z, z: neighbour_z - z), is_finite
    )
    mean_diff = try_divide(
        aggregate("steps", lit(0.0), lambda acc, x: acc + x), F.size("steps")
    )
    return (
        tile_edges.join(force_sort_merge_join(neighbour_edges), [*TILE_KEYS, "side"])
        .select(*TILE_KEYS, "side", diffs.alias("steps"))
        .select(
            *TILE_KEYS,
            "side",
            F.size("steps").alias("pairs"),
            mean_diff.alias("mean_step"),
            array_max(transform("steps", F.abs)).alias("max_abs_step"),
        )
        .withColumn("seam", coalesce(F.abs("mean_step") > threshold_m, lit(False)))
    )


def compute_block_relief(tiles: DataFrame, size: int) -> DataFrame:
    """Compute mean_z, sd_z and relief_m for each `size` by `size` block whose cells all have data.

    Each block is keyed as a cell of the corresponding coarser zoom level.
    """

    def compute_block_stats(tile: Record) -> Output:
        values = blocks(as_grid(tile.cells), size)
        rows, cols = np.nonzero(~np.isnan(values).any(axis=2))
        values = values[rows, cols]
        min_z = values.min(axis=1)
        relative_z = values - min_z[:, None]
        cell_keys = {
            name: indices // size
            for name, indices in to_global_cell_columns(
                tile, rows * size, cols * size
            ).items()
        }
        yield {
            **cell_keys,
            "mean_z": min_z + relative_z.mean(axis=1),
            "sd_z": relative_z.std(axis=1),
            "relief_m": relative_z.max(axis=1),
        }

    return map_rows(
        tiles,
        compute_block_stats,
        "cell_col long, cell_row long, mean_z double, sd_z double, relief_m double",
    )
