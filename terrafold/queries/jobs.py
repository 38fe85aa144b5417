"""Queries that run end-to-end jobs against a new catalog and summarize their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, rint, when

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, LEVEL_KEYS, LEVEL_TILE_KEYS, TILE_KEYS
from terrafold.functions.scalars import named
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.tiles import with_level, summarize_levels, to_cells
from terrafold.plans import export, publish
from terrafold.plans.chain import DELIVERY_MARKER, run_pipeline
from terrafold.plans.ingest import DEM_LAYER, add_delivery, ingest_delivery
from terrafold.plans.update import merge_patches
from terrafold.plans.viewshed import (
    DEFAULT_VIEWPOINT,
    VIEWSHED_LAYER,
    Viewpoint,
    publish_viewshed,
)
from terrafold.queries import sql
from terrafold.queries.inputs import (
    unpack_delivery,
    create_output_catalog,
    resolve_output_folder,
)
from terrafold.sources.catalog import Catalog
from terrafold.sources.tables import read_layer, read_table

# The stops of a patrol along the dike.
PATROL_STOPS = (
    DEFAULT_VIEWPOINT,
    Viewpoint(-90.2522, 29.3435),
    Viewpoint(-90.2548, 29.3421),
    Viewpoint(-90.2526, 29.3408),
    Viewpoint(-90.248, 29.3466),
)
_VALUE_COLUMN_RENAMES = {
    "min_z": "min_value",
    "mean_z": "mean_value",
    "max_z": "max_value",
}


def _create_dem_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Catalog:
    dem = read_layer(spark, data_dir)
    return create_output_catalog(
        spark, output_dir, with_level(dem, DEM_LAYER, BASE_ZOOM), dem.count()
    )


def ingest_dem(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Triangulate the delivered LAS files into the dem layer at zooms 18 to 0, and return per-tile statistics."""
    catalog = create_output_catalog(spark, output_dir)
    ingest_delivery(unpack_delivery(spark, data_dir), catalog)
    return catalog.statistics().select(
        "zoom", *TILE_KEYS, "mean_z", "data_cells", "min_z", "max_z"
    )


def ingest_second_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the first delivery, add the second in an incremental run, and return the action taken on each tile."""
    initial_catalog = create_output_catalog(spark, output_dir)
    ingest_delivery(unpack_delivery(spark, data_dir), initial_catalog)
    catalog = Catalog(spark, initial_catalog.folder)
    rewritten_levels = add_delivery(
        unpack_delivery(spark, data_dir, "las_second_delivery"), catalog
    )
    tiles = catalog.statistics()
    for levels, flag in (
        (initial_catalog.levels(), "was_stored"),
        (rewritten_levels, "is_rewritten"),
    ):
        keys = catalog.scan(levels).select(*LEVEL_TILE_KEYS, lit(True).alias(flag))
        tiles = tiles.join(force_sort_merge_join(keys), LEVEL_TILE_KEYS, "left")
    action = (
        when(isnull("was_stored"), "inserted")
        .when(col("is_rewritten"), "updated")
        .otherwise("untouched")
    )
    return tiles.select(
        "zoom",
        *TILE_KEYS,
        action.alias("action"),
        "data_cells",
        "min_z",
        "mean_z",
        "max_z",
    )


def compute_viewshed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the default viewpoint's viewshed on the dem layer at zooms 18 to 0, and sum visibility per tile."""
    catalog = _create_dem_catalog(spark, data_dir, output_dir)
    publish_viewshed(catalog)
    total = coalesce(col("data_cells") * col("mean_z"), lit(0.0))
    visible_sum = when(col("zoom") == BASE_ZOOM, rint(total)).otherwise(total)
    tiles = catalog.statistics(catalog.levels(VIEWSHED_LAYER))
    return tiles.select(
        "zoom", *TILE_KEYS, "data_cells", visible_sum.alias("visible_sum")
    )


def viewshed_several_viewpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the patrol stops' combined viewshed with no distance limit, and return each data cell's visibility."""
    catalog = _create_dem_catalog(spark, data_dir, output_dir)
    publish_viewshed(
        catalog,
        PATROL_STOPS,
        rejects_folder=resolve_output_folder(spark, output_dir, "rejected-viewpoints"),
    )
    cells = to_cells(catalog.read(VIEWSHED_LAYER, BASE_ZOOM), "visible")
    return cells.withColumn("visible", col("visible").cast("int"))


def survey_to_viewshed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and ingest the delivery, compute the viewshed on the new layer, and return per-level statistics."""
    catalog = run_pipeline(
        spark,
        unpack_delivery(spark, data_dir),
        resolve_output_folder(spark, output_dir, "catalog"),
    )
    num_points = (
        lit(catalog.mark(DELIVERY_MARKER)["num_points"])
        .cast("long")
        .alias("num_points")
    )
    return summarize_levels(catalog.statistics()).select(
        *LEVEL_KEYS, num_points, "tiles", "data_cells", "mean_value"
    )


def publish_layer_pyramids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every stored layer from its highest zoom down to 0, and return per-tile statistics."""
    catalog = create_output_catalog(spark, output_dir)
    publish.publish_layers(
        catalog, publish.base_levels(read_table(spark, data_dir, "raster_tiles"))
    )
    return catalog.statistics().withColumnsRenamed(_VALUE_COLUMN_RENAMES)


def resume_layer_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt publishing the dem layer during zoom 15, then resume in a second run."""
    folder = resolve_output_folder(spark, output_dir, "catalog")
    dem = read_layer(spark, data_dir)
    for zoom in publish.publication_steps(
        Catalog(spark, folder), dem, DEM_LAYER, BASE_ZOOM, run=1
    ):
        if zoom == 15:
            break
    catalog = Catalog(spark, folder)
    publish.resume_publication(catalog, dem, DEM_LAYER, BASE_ZOOM, run=2)
    run_by_zoom = lit([level.run for level in catalog.levels(DEM_LAYER)])
    levels = summarize_levels(catalog.statistics()).withColumn(
        "written_in_run", run_by_zoom[col("zoom")]
    )
    return levels.drop("layer_name").withColumnRenamed("mean_value", "mean_z")


def replace_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish dem as `elevation` alongside another layer, roll it back to dem-prior, and return per-tile statistics."""

    def read_layer_as(layer_name: str, target_name: str) -> DataFrame:
        return with_level(
            read_layer(spark, data_dir, layer_name), target_name, BASE_ZOOM
        )

    catalog = create_output_catalog(spark, output_dir)
    publish.publish_layers(
        catalog,
        read_layer_as("dem", "elevation").union(
            read_layer_as("mast-viewshed", "mast-viewshed")
        ),
    )
    publish.publish_layer(
        catalog,
        read_layer(spark, data_dir, "dem-prior"),
        "elevation",
        BASE_ZOOM,
        replace=True,
    )
    return (
        catalog.statistics()
        .withColumnsRenamed(_VALUE_COLUMN_RENAMES)
        .select(*LEVEL_TILE_KEYS, "data_cells", "mean_value")
    )


def merge_dem_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the patches into a copy of the dem layer, and return the action taken on each tile."""
    dem = read_layer(spark, data_dir)
    catalog = create_output_catalog(
        spark, output_dir, with_level(dem, DEM_LAYER, BASE_ZOOM)
    )
    patch_cells, _ = merge_patches(
        catalog, read_table(spark, data_dir, "dem_patches"), DEM_LAYER
    )
    patched_counts = patch_cells.groupBy(*named(grid.cell_to_tile())).count()
    action = (
        when(col("count").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        catalog.statistics(catalog.levels(zoom=BASE_ZOOM))
        .join(force_sort_merge_join(patched_counts), TILE_KEYS, "left")
        .join(
            force_sort_merge_join(
                dem.select(*TILE_KEYS, lit(True).alias("was_stored"))
            ),
            TILE_KEYS,
            "left",
        )
        .withColumns({"action": action, "patched_cells": coalesce("count", lit(0))})
        .select(*TILE_KEYS, "action", "patched_cells", "data_cells", "mean_z")
    )


RESOLVED_PATCH_CELLS_SQL = """
SELECT first_col + i % n_cols AS cell_col, first_row + i // n_cols AS cell_row, z, patch_id
FROM (
    SELECT *, unnest(range(len(cells))) AS i, unnest(cells) AS z FROM dem_patches
    WHERE n_cols > 0 AND n_rows > 0 AND len(cells) = n_cols::BIGINT * n_rows
        AND first_col BETWEEN 0 AND 67108864 - n_cols AND first_row BETWEEN 0 AND 67108864 - n_rows)
WHERE isfinite(z)
QUALIFY row_number() OVER (PARTITION BY cell_col, cell_row ORDER BY surveyed_at DESC NULLS LAST, patch_id DESC) = 1"""

MERGE_DEM_PATCHES_SQL = f"""
WITH offers AS ({RESOLVED_PATCH_CELLS_SQL}),
merged AS (
    SELECT cell_col // 256 AS tile_col, cell_row // 256 AS tile_row, count(o.z) AS patched, count(*) AS n,
        avg(coalesce(o.z, d.z)) AS mean_z
    FROM {sql.cells()} d FULL JOIN offers o USING (cell_col, cell_row) GROUP BY ALL)
SELECT tile_col, tile_row,
    CASE WHEN cells IS NULL THEN 'inserted' WHEN patched > 0 THEN 'updated' ELSE 'kept' END AS action,
    coalesce(patched, 0) AS patched_cells, coalesce(n, 0) AS data_cells, mean_z
FROM {sql.tiles()} FULL JOIN merged USING (tile_col, tile_row)"""


def refresh_pyramid_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Patch the published dem pyramid, and list the rewritten tiles for cache invalidation."""
    catalog = create_output_catalog(spark, output_dir)
    publish.publish_layers(
        catalog, with_level(read_layer(spark, data_dir), DEM_LAYER, BASE_ZOOM)
    )
    original_levels = catalog.levels()
    _, rewritten_levels = merge_patches(
        catalog, read_table(spark, data_dir, "dem_patches"), DEM_LAYER
    )
    new_stats = catalog.statistics(rewritten_levels)
    old_stats = catalog.statistics(
        original_levels, only=new_stats.select(*LEVEL_TILE_KEYS)
    )
    joined = new_stats.join(
        force_sort_merge_join(
            old_stats.select(*LEVEL_TILE_KEYS, col("mean_z").alias("old_mean_z"))
        ),
        LEVEL_TILE_KEYS,
        "left",
    )
    return joined.select(
        "zoom",
        *TILE_KEYS,
        "data_cells",
        "old_mean_z",
        col("mean_z").alias("new_mean_z"),
    )


def export_layer_geotiffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mosaic every stored layer and zoom into GeoTIFF files, then read them back and summarize each file."""
    folder = resolve_output_folder(spark, output_dir, "geotiffs")
    return export.describe_geotiffs(
        export.export_geotiffs(read_table(spark, data_dir, "raster_tiles"), folder),
        folder,
    )
