"""Metadata and statistics queries for the layers in the raster_tiles table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get_json_object,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from terrafold.functions.attributes import histogram_buckets
from terrafold.functions.grid import LEVEL_KEYS
from terrafold.operators import distribution, layout, pyramid, resample
from terrafold.queries import sql
from terrafold.queries.inputs import create_output_catalog
from terrafold.sources.catalog import HISTOGRAM
from terrafold.sources.tables import read_layer, read_table


def layer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key bounds, map extent, layout and cell type of each layer and zoom."""
    return layout.describe_levels(read_table(spark, data_dir, "raster_tiles"))


LAYER_METADATA_SQL = f"""
SELECT * EXCLUDE (w), col_min * 256 * w - {sql.HALF_WORLD_M} AS xmin, {sql.HALF_WORLD_M} - (row_max + 1) * 256 * w AS ymin,
    (col_max + 1) * 256 * w - {sql.HALF_WORLD_M} AS xmax, {sql.HALF_WORLD_M} - row_min * 256 * w AS ymax,
    w AS cell_width, 256 AS tile_size, 'EPSG:3857' AS crs, 'float64' AS cell_type
FROM (
    SELECT layer_name, zoom, count(*) AS tiles, min(tile_col) AS col_min, max(tile_col) AS col_max,
        min(tile_row) AS row_min, max(tile_row) AS row_max, {sql.width("zoom")} AS w
    FROM raster_tiles GROUP BY ALL)"""


def layer_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 20-bucket adaptive histogram per layer and zoom, store it as a zoom-0 attribute, and read it back.

    The attribute for a layer's highest zoom is named `histogram`; the others have a zoom suffix, e.g. `histogram_16`.
    """
    is_max_zoom = col("zoom") == F.max("zoom").over(Window.partitionBy("layer_name"))
    attributes = distribution.compute_adaptive_histogram(
        read_table(spark, data_dir, "raster_tiles")
    ).select(
        "layer_name",
        concat_ws("_", lit(HISTOGRAM), when(~is_max_zoom, col("zoom"))).alias(
            "attr_name"
        ),
        to_json(struct("zoom", "buckets")).alias("attr_json"),
    )
    catalog = create_output_catalog(spark, output_dir)
    catalog.commit(attributes=attributes.withColumn("zoom", lit(0)))
    zoom = get_json_object("attr_json", "$.zoom").cast("int").alias("zoom")
    buckets = posexplode(histogram_buckets(col("attr_json"))).alias("place", "bucket")
    stored_buckets = catalog.attributes().select("layer_name", zoom, buckets)
    return stored_buckets.selectExpr(
        *LEVEL_KEYS, "place + 1 AS bucket_no", "bucket.value", "bucket.count AS cells"
    )


def layer_histogram_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact histogram with 20 equal-width bins for each layer and zoom."""
    return distribution.compute_equal_width_histogram(
        read_table(spark, data_dir, "raster_tiles")
    )


LAYER_HISTOGRAM_EQUAL_WIDTH_SQL = f"""
WITH counts AS (SELECT *, count(*) AS n FROM {sql.LAYER_VALUES} GROUP BY ALL),
ranges AS (SELECT layer_name, zoom, min(v) AS lo, max(v) AS hi FROM counts GROUP BY ALL),
bins AS (
    SELECT layer_name, zoom, k::INT AS bin_no, lo + (k - 1) * (hi - lo) / 20 AS lower_edge,
        sum(if(k = if(v = hi, 20, 1 + floor(20 * (v - lo) / (hi - lo))), n, 0))::BIGINT AS cells
    FROM (SELECT *, unnest(range(1, 21)) AS k FROM ranges) JOIN counts USING (layer_name, zoom) GROUP BY ALL)
SELECT *, sum(cells) OVER (level ORDER BY bin_no) / sum(cells) OVER level AS cumulative_share
FROM bins WINDOW level AS (PARTITION BY layer_name, zoom)"""


def layer_quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20 exact quantile breaks per layer and zoom, giving colour classes of equal area."""
    return distribution.compute_quantile_breaks(
        read_table(spark, data_dir, "raster_tiles")
    ).drop("data_cells")


LAYER_QUANTILE_BREAKS_SQL = f"""
WITH running AS (
    SELECT layer_name, zoom, v, sum(n) OVER (level ORDER BY v) AS reached, sum(n) OVER level AS total
    FROM (SELECT *, count(*) AS n FROM {sql.LAYER_VALUES} GROUP BY ALL) WINDOW level AS (PARTITION BY layer_name, zoom))
SELECT layer_name, zoom, k::INT AS break_no, min(v) AS break_value, min(reached)::BIGINT AS cells_at_or_below
FROM (SELECT *, unnest(range(1, 21)) AS k FROM running) WHERE 20 * reached >= k * total GROUP BY ALL"""


def approx_quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20 approximate quantile breaks in a single scan, with a rank error of at most 0.5%."""
    breaks = distribution.compute_quantile_breaks(
        read_table(spark, data_dir, "raster_tiles"), rank_error=0.005
    )
    return breaks.select(*LEVEL_KEYS, "break_no", "data_cells", "break_value")


def pyramid_level_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the dem layer to half its resolution, returning one row per cell."""
    return pyramid.parent_cells(read_layer(spark, data_dir))


PYRAMID_LEVEL_CELLS_SQL = f"""
SELECT cell_col // 2 AS cell_col, cell_row // 2 AS cell_row, count(*)::INT AS children, avg(z) AS z
FROM {sql.cells()} GROUP BY ALL"""


def zcurve_tile_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the tiles in Z-order, and return each tile's Z-order position and its footprint in degrees."""
    return layout.compute_z_order_index(
        create_output_catalog(
            spark, output_dir, read_table(spark, data_dir, "raster_tiles")
        ).scan()
    )


ZCURVE_TILE_INDEX_SQL = """
SELECT *, row_number() OVER (PARTITION BY layer_name, zoom ORDER BY z_index) AS curve_rank,
    tile_col * 360 / pow(2, zoom) - 180 AS west, (tile_col + 1) * 360 / pow(2, zoom) - 180 AS east,
    degrees(2 * atan(exp(pi() * (1 - 2 * (tile_row + 1) / pow(2, zoom))))) - 90 AS south,
    degrees(2 * atan(exp(pi() * (1 - 2 * tile_row / pow(2, zoom))))) - 90 AS north
FROM (
    SELECT layer_name, zoom, tile_col, tile_row,
        list_sum([(((tile_col >> i) & 1) + 2 * ((tile_row >> i) & 1)) << (2 * i) FOR i IN range(30)])::BIGINT AS z_index
    FROM raster_tiles)"""


def warp_dem_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the dem layer to a longitude/latitude grid of 100,000 cells per degree for export."""
    return resample.to_lon_lat(read_layer(spark, data_dir), cells_per_degree=100_000)


WARP_DEM_TO_LONLAT_SQL = f"""
WITH footprints AS (SELECT * FROM ({ZCURVE_TILE_INDEX_SQL}) WHERE layer_name = 'dem' AND zoom = 18),
meridians AS (
    SELECT *, unnest(range(floor(west * 1e5)::BIGINT, ceil(east * 1e5)::BIGINT)) AS lon_index FROM footprints),
targets AS (
    SELECT DISTINCT *, 6378137 * radians((lon_index + 0.5e0) / 1e5) AS x,
        6378137 * ln(tan(pi() / 4 + radians((lat_index + 0.5e0) / 1e5) / 2)) AS y
    FROM (
        SELECT lon_index, unnest(range(floor(south * 1e5)::BIGINT, ceil(north * 1e5)::BIGINT)) AS lat_index
        FROM meridians))
SELECT lon_index, lat_index, z FROM {sql.bilinear("targets", "z")}"""
