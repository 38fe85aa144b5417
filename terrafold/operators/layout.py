"""Tile layout per layer and zoom: key bounds, extents and Z-order. Cell values are never read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright

from terrafold.functions import grid, projection
from terrafold.functions.grid import LEVEL_KEYS, LEVEL_TILE_KEYS
from terrafold.operators.skew import force_sort_merge_join

BOUNDS_COLUMNS = ["col_min", "row_min", "col_max", "row_max"]


def compute_key_bounds(tiles: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the tile count and inclusive tile key bounds per layer and zoom."""
    bounds = (
        f"{agg}(tile_{axis}) AS {axis}_{agg}"
        for axis in ("col", "row")
        for agg in ("min", "max")
    )
    return tiles.groupBy(*LEVEL_KEYS, *extra_keys).agg(
        expr("count(*) AS tiles"), *map(expr, bounds)
    )


def describe_levels(tiles: DataFrame) -> DataFrame:
    """Return the key bounds, tile-aligned extent, layout, CRS and cell type per layer and zoom."""
    zoom = col("zoom")
    return compute_key_bounds(tiles).withColumns(
        {
            **grid.extent(zoom, *map(col, BOUNDS_COLUMNS)),
            "cell_width": grid.cell_width(zoom),
            "tile_size": lit(grid.TILE_SIZE),
            "crs": lit(grid.CRS),
            "cell_type": lit(grid.CELL_TYPE),
        }
    )


def compute_z_order_index(
    tiles: DataFrame, range_bits: int = grid.BASE_ZOOM
) -> DataFrame:
    """Return each tile's z_index, its curve_rank within its layer and zoom, and its bounds in degrees.

    Ranks are computed within Z-order ranges and then offset by the row count of the preceding ranges, so no
    window partition is larger than the square root of the grid's tile count.
    """
    keys = tiles.select(*LEVEL_TILE_KEYS, grid.z_index().alias("z_index"))
    keys = keys.withColumn("stretch", shiftright("z_index", range_bits))
    running_count = F.sum("count").over(
        Window.partitionBy(*LEVEL_KEYS).orderBy("stretch")
    )
    offsets = (
        keys.groupBy(*LEVEL_KEYS, "stretch")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    rank_in_range = row_number().over(
        Window.partitionBy(*LEVEL_KEYS, "stretch").orderBy("z_index")
    )
    extent = grid.extent(col("zoom"), *map(col, 2 * grid.TILE_KEYS))
    return keys.join(force_sort_merge_join(offsets), [*LEVEL_KEYS, "stretch"]).select(
        *LEVEL_TILE_KEYS,
        "z_index",
        (col("earlier") + rank_in_range).alias("curve_rank"),
        projection.longitude(extent["xmin"]).alias("west"),
        projection.longitude(extent["xmax"]).alias("east"),
        projection.latitude(extent["ymin"]).alias("south"),
        projection.latitude(extent["ymax"]).alias("north"),
    )
