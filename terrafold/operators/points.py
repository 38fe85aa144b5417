"""Clean, reproject, bin, thin and sample points with columns x, y and z."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    rint,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from terrafold.functions import grid, projection
from terrafold.functions.grid import BASE_ZOOM, CELL_KEYS, HALF_WORLD, TILE_KEYS
from terrafold.functions.scalars import is_finite, named, utc_day
from terrafold.operators.ranks import compute_quantiles
from terrafold.operators.skew import force_sort_merge_join
from terrafold.session import materialize

MIN_TILE_POINTS = 3

# Point classification codes from the LAS standard.
GROUND = 2
VEGETATION = (3, 4, 5)
BUILDING = 6
WATER = 9
NOISE = (7, 18)


def filter_usable(points: DataFrame) -> DataFrame:
    """Keep points with finite coordinates inside the world bounds. The filter supports Parquet predicate pushdown."""
    limits = {"x": f"{HALF_WORLD}D", "y": f"{HALF_WORLD}D", "z": "double('infinity')"}
    return points.where(
        " AND ".join(
            f"{axis} > -{limit} AND {axis} < {limit}" for axis, limit in limits.items()
        )
    )


def deduplicate_usable(points: DataFrame) -> DataFrame:
    """Return usable points, deduplicated by point_id to handle redelivered batches."""
    return filter_usable(points).dropDuplicates(["point_id"])


def remove_noise(points: DataFrame) -> DataFrame:
    """Drop points classified as noise. Points with a null class_code are kept."""
    return points.where(col("class_code").isNull() | ~col("class_code").isin(*NOISE))


def rejection_reason() -> Column:
    """Return the reason a point is rejected (missing, not_finite or off_grid), or null if it is usable."""
    x, y, z = col("x"), col("y"), col("z")
    return (
        when(x.isNull() | y.isNull() | z.isNull(), "missing")
        .when(~(is_finite(x) & is_finite(y) & is_finite(z)), "not_finite")
        .when(~grid.in_world_bounds(x, y), "off_grid")
    )


def reproject(points: DataFrame) -> DataFrame:
    """Reproject x, y from the CRS in the epsg column to Web Mercator, add lon and lat, and drop off-grid points."""
    other_columns = [name for name in points.columns if name not in ("x", "y")]
    points = points.where(f"epsg IN {tuple(sorted(projection.SUPPORTED_EPSG))}")
    is_utm = f"epsg NOT IN ({projection.WEB_MERCATOR}, {projection.LON_LAT})"
    northing = f"y - if(epsg >= {projection.SOUTHERN_UTM[0]}, {projection.UTM_SOUTHERN_FALSE_NORTHING}D, 0)"
    for step in projection.utm_inverse(
        f"if({is_utm}, x, NULL)", f"if({is_utm}, {northing}, NULL)", "epsg % 100"
    ):
        points = points.withColumns(step)

    x, y, epsg = col("x"), col("y"), col("epsg")
    is_mercator = epsg == projection.WEB_MERCATOR
    is_lon_lat = epsg == projection.LON_LAT
    lon = (
        when(is_lon_lat, x)
        .when(is_mercator, projection.longitude(x))
        .otherwise(col("utm_lon"))
    )
    lat = (
        when(is_lon_lat, y)
        .when(is_mercator, projection.latitude(y))
        .otherwise(col("utm_lat"))
    )
    map_x = when(is_mercator, x).otherwise(projection.mercator_x(col("lon")))
    map_y = when(is_mercator, y).otherwise(projection.mercator_y(col("lat")))
    # The generator blocks predicate pushdown, which would duplicate the trigonometric expressions in every filter.
    position = inline(array(struct("lon", "lat", map_x.alias("x"), map_y.alias("y"))))
    return (
        points.withColumns({"lon": lon, "lat": lat})
        .select(*other_columns, position)
        .where(grid.in_world_bounds(x, y))
    )


def count_points_per_tile(points: DataFrame, zoom: int = BASE_ZOOM) -> DataFrame:
    """Compute point counts and z statistics per tile, and flag tiles with enough points to triangulate."""
    return (
        points.groupBy(*named(grid.point_to_tile(zoom)))
        .agg(
            count("*").alias("num_points"),
            count_distinct("x", "y").alias("positions"),
            F.min("z").alias("min_z"),
            avg("z").alias("mean_z"),
            F.max("z").alias("max_z"),
        )
        .withColumn("kept", col("num_points") >= MIN_TILE_POINTS)
    )


def get_triangulable_tiles(points: DataFrame, zoom: int = BASE_ZOOM) -> DataFrame:
    """Return the keys and num_points of tiles with enough points to triangulate."""
    counts = points.groupBy(*named(grid.point_to_tile(zoom))).agg(
        count("*").alias("num_points")
    )
    return counts.where(col("num_points") >= MIN_TILE_POINTS)


def suggest_base_zoom(points: DataFrame) -> DataFrame:
    """Return one row with the median point spacing of triangulable tiles and the lowest zoom whose cells are no wider."""
    spacings = get_triangulable_tiles(points).select(
        (grid.tile_width(BASE_ZOOM) / sqrt("num_points")).alias("value")
    )
    spacing_counts = (
        spacings.groupBy("value")
        .agg(count("*").alias("weight"))
        .withColumn("zoom", lit(BASE_ZOOM))
    )
    median = compute_quantiles(materialize(spacing_counts), ["zoom"], [1], parts=2)
    suggested_zoom = expr(
        f"size(filter(sequence(0, 63), zoom -> {grid.cell_width(0)}D / pow(2, zoom) > spacing_m))"
    )
    summary = median.agg(
        coalesce(F.max("total"), lit(0)).alias("tiles"),
        F.max("value").alias("spacing_m"),
    )
    return summary.withColumn("base_zoom", when(col("tiles") > 0, suggested_zoom))


def compute_cell_statistics(points: DataFrame, zoom: int) -> DataFrame:
    """Compute point counts, min, mean and max z, and mean intensity for each occupied cell."""
    return points.groupBy(*named(grid.point_to_cell(zoom))).agg(
        count("*").alias("num_points"),
        count_if(col("return_number") == 1).alias("first_returns"),
        F.min("z").alias("min_z"),
        avg("z").alias("mean_z"),
        F.max("z").alias("max_z"),
        avg("intensity").alias("mean_intensity"),
    )


def thin(points: DataFrame, zoom: int, voxel_height: float = 1.0) -> DataFrame:
    """Return the lowest point and the point count of each voxel, one cell wide and `voxel_height` metres tall."""
    scaled_z = col("z") / voxel_height
    # Compute the floor as a double because an outlier height could overflow an integer.
    z_index = rint(scaled_z) - (rint(scaled_z) > scaled_z).cast("double")
    voxels = points.withColumns(
        {**grid.point_to_cell(zoom), "storey": z_index}
    ).groupBy(*CELL_KEYS, "storey")
    lowest = voxels.agg(
        F.min(struct("z", "point_id", "x", "y")).alias("lowest"),
        count("*").alias("stands_for"),
    )
    return lowest.select(
        "lowest.point_id", "lowest.x", "lowest.y", "lowest.z", "stands_for"
    )


def sample_per_tile(
    points: DataFrame, size: int, zoom: int = BASE_ZOOM, seed: int = 0
) -> DataFrame:
    """Sample up to `size` points per tile by a hash of point_id, adding draw_no and weight.

    Spark applies the rank limit in every map task before the shuffle, so even a dense tile shuffles few rows.
    """
    binned = points.withColumns(grid.point_to_tile(zoom))
    tile_window = Window.partitionBy(*TILE_KEYS)
    hash_rank = row_number().over(
        tile_window.orderBy(xxhash64("point_id", lit(seed)), "point_id")
    )
    sampled = binned.withColumn("ticket", hash_rank).where(col("ticket") <= size)
    return (
        sampled.join(
            force_sort_merge_join(binned.groupBy(*TILE_KEYS).count()), TILE_KEYS
        )
        .withColumn("draw_no", row_number().over(tile_window.orderBy("point_id")))
        .withColumn("weight", col("count") / least("count", lit(size)))
        .drop("ticket", "count")
    )


def estimate_height_percentiles(
    points: DataFrame, percents: Sequence[int], accuracy: int = 500
) -> DataFrame:
    """Return num_points and p<percent>_z per triangulable tile, with a relative rank error of at most 1 / `accuracy`."""
    estimates = percentile_approx(
        "z", [percent / 100 for percent in percents], accuracy
    ).alias("estimates")
    tiles = points.groupBy(*named(grid.point_to_tile(BASE_ZOOM))).agg(
        count("*").alias("num_points"), estimates
    )
    columns = (
        col("estimates")[index].alias(f"p{percent:02d}_z")
        for index, percent in enumerate(percents)
    )
    return tiles.where(col("num_points") >= MIN_TILE_POINTS).select(
        *TILE_KEYS, "num_points", *columns
    )


def estimate_daily_coverage(
    points: DataFrame, zoom: int, sketch_bits: int = 14
) -> DataFrame:
    """Return num_rows and approximate daily and cumulative distinct cell counts per UTC acquisition date.

    The running total merges one small HyperLogLog sketch per day; 14 bits give a standard error of 0.8%.
    """
    sketch = hll_sketch_agg(
        grid.cell_id(**grid.point_to_cell(zoom)), sketch_bits
    ).alias("sketch")
    by_day = points.dropna(subset="acquired_at").groupBy(
        utc_day("acquired_at").alias("acquired_on")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("acquired_on"))
    return by_day.agg(count("*").alias("num_rows"), sketch).select(
        "acquired_on",
        "num_rows",
        hll_sketch_estimate("sketch").alias("day_cells"),
        hll_sketch_estimate(cumulative_sketch).alias("total_cells"),
    )
