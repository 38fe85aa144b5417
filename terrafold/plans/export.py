"""Job: mosaic layers into GeoTIFF sheets, `layer/zoom/<column>_<row>.tif`, for use outside the catalog."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, shiftright

from terrafold import storage
from terrafold.functions import grid
from terrafold.functions.grid import LEVEL_KEYS, TILE_KEYS, TILE_SIZE
from terrafold.kernels import geotiff
from terrafold.kernels.arrays import as_grid
from terrafold.sources.files import resolve_filesystem, encode_path_segment, write_files
from terrafold.tasks import Output, Record, Rows, map_groups, map_rows

SHEET_BITS = 2
SHEET_KEYS = [*LEVEL_KEYS, "sheet_col", "sheet_row"]
_DESCRIPTION_SCHEMA = (
    "west_x double, north_y double, cell_m double, data_cells long, "
    "min_value double, mean_value double, max_value double, mean_x double, mean_y double"
)


def export_geotiffs(tiles: DataFrame, output_folder: str) -> DataFrame:
    """Write a GeoTIFF for each sheet of 4 by 4 tiles that contains data. Return each sheet's key, path and size."""
    tiles_per_side = 1 << SHEET_BITS

    def build_mosaic(key: Record, sheet_tiles: Rows) -> Output:
        pixels = np.full((tiles_per_side, TILE_SIZE, tiles_per_side, TILE_SIZE), np.nan)
        for tile in sheet_tiles:
            pixels[
                tile.tile_row % tiles_per_side, :, tile.tile_col % tiles_per_side
            ] = as_grid(tile.cells)
        if not np.isnan(pixels).all():
            bounds = grid.extent(
                key.zoom - SHEET_BITS,
                key.sheet_col,
                key.sheet_row,
                key.sheet_col,
                key.sheet_row,
            )
            mosaic = pixels.reshape(tiles_per_side * TILE_SIZE, -1)
            sheet = geotiff.GeoRaster(
                mosaic, bounds["xmin"], bounds["ymax"], grid.cell_width(key.zoom)
            )
            yield {"content": geotiff.encode(sheet)}

    keyed_tiles = tiles.withColumns(
        {
            sheet_key: shiftright(tile_key, SHEET_BITS)
            for sheet_key, tile_key in zip(SHEET_KEYS[2:], TILE_KEYS)
        }
    )
    files = map_groups(
        keyed_tiles, SHEET_KEYS, build_mosaic, "content binary", keep=SHEET_KEYS
    )
    path = format_string(
        "%s/%d/%d_%d.tif", encode_path_segment("layer_name"), *SHEET_KEYS[1:]
    )
    return write_files(files.withColumn("path", path), output_folder)


def describe_geotiffs(sheets: DataFrame, folder: str) -> DataFrame:
    """Read exported sheets and return each file's origin, pixel size, value statistics and data centroid."""
    folder = storage.qualify_path(sheets.sparkSession, folder)

    def describe_file(file: Record) -> Output:
        filesystem, path = resolve_filesystem(f"{folder}/{file.path}")
        with filesystem.open_input_file(path) as stream:
            sheet = geotiff.decode(stream.readall())
        rows, cols = np.nonzero(~np.isnan(sheet.pixels))
        data = sheet.pixels[rows, cols]
        yield {
            **{name: getattr(sheet, name) for name in ("west_x", "north_y", "cell_m")},
            **{
                "data_cells": len(data),
                "min_value": data.min(),
                "mean_value": data.mean(),
                "max_value": data.max(),
            },
            "mean_x": sheet.west_x + (cols.mean() + 0.5) * sheet.cell_m,
            "mean_y": sheet.north_y - (rows.mean() + 0.5) * sheet.cell_m,
        }

    return map_rows(sheets, describe_file, _DESCRIPTION_SCHEMA, keep=SHEET_KEYS)
