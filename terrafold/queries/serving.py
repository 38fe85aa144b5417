"""Queries that render tiles and serve the map requests in the tile_requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.functions.grid import LEVEL_TILE_KEYS
from terrafold.operators import colors, requests
from terrafold.operators.skew import filter_by_keys
from terrafold.plans import publish, serve
from terrafold.queries import sql
from terrafold.queries.inputs import (
    create_output_catalog,
    resolve_output_folder,
    read_catalog_tables,
)
from terrafold.sources.catalog import Catalog
from terrafold.sources.manifest import write_report
from terrafold.sources.tables import read_table


def layer_color_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each layer's 20 class breaks and colours, and write a report of layers without a valid histogram."""
    attributes = read_table(spark, data_dir, "layer_attributes")
    skipped_layers = colors.layers_without_histogram(attributes)
    write_report(
        skipped_layers,
        resolve_output_folder(spark, output_dir, "layers-without-histogram"),
    )
    return colors.build_color_maps(
        attributes, read_table(spark, data_dir, "color_ramps")
    )


LAYER_COLOR_MAPS_SQL = f"""
SELECT layer_name, class_no, break_value, ramp_name, rgba
FROM (SELECT *, {sql.RAMP} AS ramp_name FROM {sql.CLASS_BREAKS}) JOIN color_ramps USING (ramp_name, class_no)"""


def classify_layer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a colour class to every tile cell in layers that have a histogram."""
    tiles, attributes = read_catalog_tables(spark, data_dir)
    return colors.classify(tiles, colors.compute_class_breaks(attributes))


CLASSIFY_LAYER_CELLS_SQL = f"""
WITH cells AS (SELECT * EXCLUDE (cells), unnest(range(65536)) AS i, unnest(cells) AS v FROM raster_tiles),
classes AS (
    SELECT layer_name, v, if(isfinite(v), min(if(v <= break_value, class_no, 20)), 0) AS class_no
    FROM (SELECT DISTINCT layer_name, v FROM cells) JOIN {sql.CLASS_BREAKS} USING (layer_name) GROUP BY layer_name, v)
SELECT layer_name, zoom, tile_col, tile_row, list(class_no ORDER BY i) AS classes
FROM cells JOIN classes USING (layer_name, v) GROUP BY ALL"""


def lookup_tile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a stored tile, or to a status explaining why the lookup failed."""
    return requests.resolve_requests(
        read_table(spark, data_dir, "tile_requests"),
        read_table(spark, data_dir, "raster_tiles"),
    )


LOOKUP_TILE_REQUESTS_SQL = f"""
SELECT request_id, layer_name, zoom, tile_col, tile_row,
    CASE WHEN zoom IS NULL THEN 'bad_path' WHEN known IS NULL THEN 'no_layer' WHEN data_cells IS NULL THEN 'no_tile'
        ELSE 'found' END AS status, data_cells
FROM {sql.REQUESTS}
LEFT JOIN (SELECT DISTINCT layer_name, zoom, true AS known FROM raster_tiles) USING (layer_name, zoom)
LEFT JOIN (SELECT * EXCLUDE (cells), len({sql.FINITE_VALUES}) AS data_cells FROM raster_tiles)
    USING (layer_name, zoom, tile_col, tile_row)"""


def missing_tile_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most requested missing tiles per layer, to prioritise what to build next."""
    request_log = read_table(spark, data_dir, "tile_requests")
    tiles = read_table(spark, data_dir, "raster_tiles")
    return requests.rank_missing_tiles(request_log, tiles, top=100)


_TILE_DEMAND = f"""(
    SELECT layer_name, zoom, tile_col, tile_row, count(*) AS requests, count(DISTINCT client_id) AS clients
    FROM {sql.REQUESTS} GROUP BY ALL)"""

MISSING_TILE_DEMAND_SQL = f"""
SELECT *,
    row_number() OVER (PARTITION BY layer_name ORDER BY requests DESC, zoom, tile_col, tile_row)::INT AS demand_rank
FROM {_TILE_DEMAND} ANTI JOIN raster_tiles USING (layer_name, zoom, tile_col, tile_row)
WHERE layer_name IN (SELECT layer_name FROM raster_tiles) QUALIFY demand_rank <= 100"""


def _serve_logged_requests(
    catalog: Catalog, data_dir: str, output_dir: str | None
) -> DataFrame:
    request_log, ramps = (
        read_table(catalog.spark, data_dir, name)
        for name in ("tile_requests", "color_ramps")
    )
    images = serve.serve_requests(
        catalog,
        request_log,
        ramps,
        resolve_output_folder(catalog.spark, output_dir, "images"),
    )
    return images.select(
        *LEVEL_TILE_KEYS, "requests", "ramp_name", "opaque_pixels", "rgba_sum"
    )


def serve_tile_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render one PNG per requested catalog tile and return summary statistics for each image."""
    catalog = create_output_catalog(spark, output_dir)
    catalog.load(*read_catalog_tables(spark, data_dir))
    return _serve_logged_requests(catalog, data_dir, output_dir)


SERVE_TILE_BATCH_SQL = f"""
SELECT layer_name, zoom, tile_col, tile_row, requests, ramp_name, count(rgba) AS opaque_pixels,
    coalesce(sum(rgba), 0)::BIGINT AS rgba_sum
FROM (
    SELECT * EXCLUDE (classes), {sql.RAMP} AS ramp_name, unnest(classes) AS class_no FROM ({CLASSIFY_LAYER_CELLS_SQL}))
JOIN {_TILE_DEMAND} USING (layer_name, zoom, tile_col, tile_row) LEFT JOIN color_ramps USING (ramp_name, class_no)
GROUP BY ALL"""


def serve_published_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a live map: publish all layers with recomputed histograms, then serve logged requests at every zoom."""
    catalog = create_output_catalog(spark, output_dir)
    publish.publish_layers(
        catalog, publish.base_levels(read_table(spark, data_dir, "raster_tiles"))
    )
    return _serve_logged_requests(catalog, data_dir, output_dir)


def seed_tile_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pre-render non-empty tiles at every zoom for layers with a histogram and return per-image statistics."""
    tiles, attributes = read_catalog_tables(spark, data_dir)
    catalog = create_output_catalog(spark, output_dir)
    renderable_tiles = filter_by_keys(
        tiles, colors.get_layer_histograms(attributes).select("layer_name")
    )
    pyramids = catalog.scan(
        publish.with_lower_zooms(
            catalog, catalog.stage(publish.base_levels(renderable_tiles))
        )
    )
    ramps = read_table(spark, data_dir, "color_ramps")
    images = serve.seed_cache(
        pyramids, attributes, ramps, resolve_output_folder(spark, output_dir, "images")
    )
    return images.select(*LEVEL_TILE_KEYS, "opaque_pixels", "rgba_sum")
