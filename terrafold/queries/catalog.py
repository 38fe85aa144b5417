"""Queries that list, audit and maintain the catalog defined by the raster_tiles and layer_attributes tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.operators import inventory
from terrafold.queries import sql
from terrafold.queries.inputs import create_output_catalog, read_catalog_tables

# (layer name, zoom) pairs to delete; a zoom of None matches all zoom levels.
RETIRED_LEVELS = (("dem-prior", None), ("mast-viewshed", 0), ("ghost", 3))


def catalog_layer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each layer with its zoom levels and whether it has a histogram for colour mapping."""
    return inventory.list_layers(*read_catalog_tables(spark, data_dir))


CATALOG_LAYER_LIST_SQL = f"""
SELECT layer_name, count(zoom)::INT AS zooms, min(zoom) AS min_zoom, max(zoom) AS max_zoom, count(tile) AS stored_tiles,
    layer_name IN (SELECT layer_name FROM {sql.CLASS_BREAKS}) AS has_histogram, {sql.RAMP} AS ramp_name
FROM (
    SELECT layer_name, if(attr_name = 'metadata', zoom, NULL) AS zoom, NULL AS tile FROM layer_attributes
    UNION ALL SELECT layer_name, NULL, 1 FROM raster_tiles)
GROUP BY layer_name"""


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for inconsistencies between metadata and tiles, such as those left by interrupted or repeated runs."""
    return inventory.audit_levels(*read_catalog_tables(spark, data_dir))


_ATTRIBUTES_WITH_BOUNDS = """(
    SELECT * EXCLUDE (found), CASE WHEN attr_name = 'metadata' AND len(found) = 4 THEN found END AS b
    FROM (
        SELECT *, [n::BIGINT FOR n IN json_extract(try_cast(attr_json AS JSON),
            ['$.bounds.col_min', '$.bounds.row_min', '$.bounds.col_max', '$.bounds.row_max'])
            IF json_type(n) IN ('BIGINT', 'UBIGINT')] AS found
        FROM layer_attributes))"""

CATALOG_AUDIT_SQL = f"""
SELECT layer_name, zoom, count(tile_col) AS tiles, count(*) FILTER (len({sql.FINITE_VALUES}) = 0) AS empty_tiles,
    if(b IS NULL, NULL, count(*) FILTER (tile_col NOT BETWEEN b[1] AND b[3] OR tile_row NOT BETWEEN b[2] AND b[4]))
        AS tiles_outside,
    CASE WHEN attr_name IS NULL THEN 'no_metadata' WHEN b IS NULL THEN 'bad_metadata' WHEN tiles = 0 THEN 'no_tiles'
        WHEN tiles_outside > 0 THEN 'stale_bounds' ELSE 'ok' END AS status
FROM raster_tiles FULL JOIN (SELECT * FROM {_ATTRIBUTES_WITH_BOUNDS} WHERE attr_name = 'metadata') USING (layer_name, zoom)
GROUP BY layer_name, zoom, attr_name, b"""


def delete_layer_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog, delete the retired levels, and list the remaining levels."""
    catalog = create_output_catalog(spark, output_dir)
    catalog.load(*read_catalog_tables(spark, data_dir))
    for layer_name, zoom in RETIRED_LEVELS:
        catalog.delete(layer_name, zoom)
    return inventory.list_levels(catalog.statistics(), catalog.attributes())


DELETE_LAYER_LEVELS_SQL = f"""
SELECT layer_name, zoom, count(n) AS tiles, coalesce(sum(n), 0)::BIGINT AS data_cells, count(*) - count(n) AS attributes
FROM (
    SELECT layer_name, zoom, len({sql.FINITE_VALUES}) AS n FROM raster_tiles
    UNION ALL SELECT layer_name, zoom, NULL FROM layer_attributes)
WHERE layer_name <> 'dem-prior' AND (layer_name, zoom) NOT IN (('mast-viewshed', 0), ('ghost', 3)) GROUP BY ALL"""


def upsert_layer_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the metadata of every stored level into the attribute store, preserving all other attributes."""
    tiles, attributes = read_catalog_tables(spark, data_dir)
    catalog = create_output_catalog(spark, output_dir)
    updates = inventory.build_metadata_attributes(tiles)
    catalog.commit(attributes=attributes)
    catalog.commit(attributes=updates)
    return inventory.diff_attributes(attributes, updates, catalog.attributes())


UPSERT_LAYER_ATTRIBUTES_SQL = f"""
WITH upserts AS (
    SELECT layer_name, zoom, 'metadata' AS attr_name,
        [min(tile_col), min(tile_row), max(tile_col), max(tile_row)] AS fresh
    FROM raster_tiles GROUP BY ALL)
SELECT layer_name, zoom, attr_name,
    CASE WHEN fresh IS NULL THEN 'kept' WHEN earlier.zoom IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    coalesce(fresh, b)[1] AS col_min, coalesce(fresh, b)[2] AS row_min,
    coalesce(fresh, b)[3] AS col_max, coalesce(fresh, b)[4] AS row_max, if(fresh IS NULL, attr_json, NULL) AS kept_json
FROM {_ATTRIBUTES_WITH_BOUNDS} earlier FULL JOIN upserts USING (layer_name, zoom, attr_name)"""
