"""Hydrology queries on the dem layer: voids, flood pools, depressions and runoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.functions.grid import BASE_ZOOM
from terrafold.operators import depressions, flow, patches, regions, voids, water
from terrafold.operators.tiles import with_level
from terrafold.queries.inputs import create_output_catalog, read_valid_points
from terrafold.session import materialize
from terrafold.sources.tables import read_layer

FLOOD_LEVEL_M = 20.5


def nodata_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected NoData regions, such as rivers and ponds, over which viewsheds are unreliable."""
    return regions.find_nodata_regions(read_layer(spark, data_dir))


def flood_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the separate pools that would form at the flood level and compute their volumes."""
    return regions.find_flood_pools(read_layer(spark, data_dir), FLOOD_LEVEL_M)


def fill_depressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells in closed depressions with their spill elevations."""
    return depressions.fill_depressions(read_layer(spark, data_dir))


def flow_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of cells that drain through each cell, and the outlet it drains to."""
    return flow.compute_flow_accumulation(read_layer(spark, data_dir))


def fill_voids_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each void by interpolating a smooth surface from its boundary elevations."""
    return voids.interpolate_voids(read_layer(spark, data_dir))


def flatten_water_surfaces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The water surface in every cell of a pond or river; the repaired layer is written as dem-flattened."""
    dem = read_layer(spark, data_dir)
    surfaces = materialize(
        water.compute_water_surfaces(dem, read_valid_points(spark, data_dir))
    )
    flattened_dem = patches.upsert_cells(dem, surfaces, keep_untouched=True)
    create_output_catalog(
        spark, output_dir, with_level(flattened_dem, "dem-flattened", BASE_ZOOM)
    )
    return surfaces


def river_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river's longitudinal profile by reach, to show where the water level is closest to bank height."""
    return water.compute_river_profiles(
        read_layer(spark, data_dir), read_valid_points(spark, data_dir)
    )
