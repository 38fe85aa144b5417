"""Compare points and field measurements against a zoom-18 elevation layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftright,
    sqrt,
)

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, CELL_KEYS, TILE_KEYS
from terrafold.functions.scalars import is_finite, named, normalize_label
from terrafold.operators import resample
from terrafold.operators.ranks import compute_quantiles
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.terrain import compute_block_relief
from terrafold.operators.tiles import sample
from terrafold.session import materialize


def with_height_above_ground(
    points: DataFrame, tiles: DataFrame, zoom: int = BASE_ZOOM
) -> DataFrame:
    """Add ground_z, the cell value under each valid point, and height_m above it. Both are null on nodata."""
    sampled = sample(points.withColumns(grid.point_to_cell(zoom)), tiles, "ground_z")
    return sampled.select(
        *points.columns, "ground_z", (col("z") - col("ground_z")).alias("height_m")
    )


def compute_canopy_metrics(
    first_returns: DataFrame, tiles: DataFrame, zoom: int, cover_height_m: float
) -> DataFrame:
    """Aggregate first returns over data per `zoom` cell: count, fraction above `cover_height_m`, max and p95 height."""
    valid_returns = with_height_above_ground(first_returns, tiles).dropna(
        subset="height_m"
    )
    height = greatest("height_m", lit(0.0)).alias("value")
    heights = materialize(
        valid_returns.select(
            *named(grid.point_to_cell(zoom)), height, lit(1).alias("weight")
        )
    )
    summaries = heights.groupBy(*CELL_KEYS).agg(
        count("*").alias("first_returns"),
        (count_if(col("value") > cover_height_m) / count("*")).alias("cover"),
        F.max("value").alias("max_height"),
    )
    p95 = compute_quantiles(heights, CELL_KEYS, [95], parts=100).select(
        *CELL_KEYS, col("value").alias("p95_height")
    )
    return summaries.join(force_sort_merge_join(p95), CELL_KEYS)


def find_coverage_gaps(
    first_returns: DataFrame, tiles: DataFrame, block_zoom: int, max_gap_percent: int
) -> DataFrame:
    """Return each stored tile's point density, counts of dry-land blocks and of those with no points, and refly flag."""
    point_blocks = first_returns.select(
        *named(grid.point_to_cell(block_zoom))
    ).selectExpr("*", "1 AS points", "false AS dry")
    dry_blocks = compute_block_relief(tiles, 1 << (BASE_ZOOM - block_zoom)).selectExpr(
        *CELL_KEYS, "0 AS points", "true AS dry"
    )
    blocks = (
        point_blocks.union(dry_blocks)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("points").alias("points"), bool_or("dry").alias("dry"))
    )
    blocks_per_side_bits = grid.TILE_BITS - (BASE_ZOOM - block_zoom)
    tile_keys = (
        shiftright(cell_key, blocks_per_side_bits).alias(name)
        for cell_key, name in zip(CELL_KEYS, TILE_KEYS)
    )
    counts = blocks.groupBy(*tile_keys).agg(
        F.sum("points").alias("first_returns"),
        (F.sum("points") / grid.tile_width(BASE_ZOOM) ** 2).alias("density"),
        count_if("dry").cast("int").alias("dry_blocks"),
        count_if(col("dry") & (col("points") == 0)).cast("int").alias("gap_blocks"),
    )
    coverage = (
        tiles.select(*TILE_KEYS)
        .join(force_sort_merge_join(counts), TILE_KEYS, "left")
        .fillna(0)
    )
    return coverage.withColumn(
        "refly", 100 * col("gap_blocks") > max_gap_percent * col("dry_blocks")
    )


def get_valid_measurements(control_points: DataFrame) -> DataFrame:
    """Return the distinct field measurements with finite coordinates."""
    return control_points.where(
        is_finite(col("x")) & is_finite(col("y")) & is_finite(col("z"))
    ).distinct()


def compute_vertical_accuracy(control_points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return tested and untested measurement counts and the layer's mean, RMS and p95 absolute error per land cover."""
    error = col("error")
    sampled = resample.interpolate_at_points(
        get_valid_measurements(control_points), tiles, "dem_z"
    )
    errors = sampled.select(
        normalize_label("land_cover").alias("land_cover"),
        (col("dem_z") - col("z")).alias("error"),
    )
    errors = materialize(errors)
    summaries = errors.groupBy("land_cover").agg(
        count(error).alias("tested"),
        count_if(error.isNull()).alias("untested"),
        avg(error).alias("mean_error"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    abs_errors = errors.dropna().withColumns({"value": F.abs(error), "weight": lit(1)})
    p95 = compute_quantiles(abs_errors, ["land_cover"], [95], parts=100)
    p95 = p95.select("land_cover", col("value").alias("p95_abs_error"))
    return summaries.join(force_sort_merge_join(p95), "land_cover", "left")
