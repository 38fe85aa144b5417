"""Queries that build elevation surfaces from the lidar_points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.functions.grid import BASE_ZOOM, point_to_tile
from terrafold.functions.scalars import named
from terrafold.operators import neighbours, terrain, triangulation
from terrafold.operators.points import GROUND
from terrafold.operators.tiles import with_level, to_cells
from terrafold.queries import sql
from terrafold.queries.inputs import (
    read_distinct_points,
    create_output_catalog,
    read_valid_points,
)
from terrafold.sources.tables import read_layer

# Interpolation between ground returns is unreliable across gaps with a larger radius than this.
MAX_GAP_RADIUS_M = 10.0


def tin_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Delaunay triangulation of the points, stitched across tile boundaries."""
    return triangulation.triangles(read_valid_points(spark, data_dir))


def tin_dem_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise the TIN to zoom-18 cells without seams between tiles."""
    return to_cells(
        triangulation.interpolate_tiles(read_valid_points(spark, data_dir)), "z"
    )


def _read_ground_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_points(spark, data_dir).where(f"class_code = {GROUND}")


def _interpolate_bare_earth(ground_points: DataFrame, zoom: int) -> DataFrame:
    return triangulation.interpolate_tiles(
        ground_points, zoom, min_points=1, max_radius=MAX_GAP_RADIUS_M
    )


def bare_earth_dem(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a zoom-17 DEM from ground returns and return its cells, leaving water and other wide gaps as nodata."""
    tiles = _interpolate_bare_earth(_read_ground_points(spark, data_dir), zoom=17)
    return to_cells(
        create_output_catalog(
            spark, output_dir, with_level(tiles, "bare-earth", 17)
        ).scan(),
        "z",
    )


def resurvey_change_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cut and fill volumes per tile where the new survey differs from the `dem` layer by more than 0.3 m."""
    dem = read_layer(spark, data_dir)
    ground_points = _read_ground_points(spark, data_dir)
    surveyed_tile_count = (
        ground_points.select(*named(point_to_tile(BASE_ZOOM))).distinct().count()
    )
    return terrain.compute_change_volumes(
        dem,
        _interpolate_bare_earth(ground_points, BASE_ZOOM),
        threshold_m=0.3,
        new_count=surveyed_tile_count,
    )


def idw_dem_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate zoom-16 cells from ground returns within 5 m using inverse-distance weighting."""
    ground_points = read_distinct_points(spark, data_dir, f"class_code = {GROUND}")
    return neighbours.interpolate_idw(ground_points, zoom=16, radius_m=5.0)


IDW_DEM_CELLS_SQL = f"""
SELECT cell_col, cell_row, count(*) AS num_points,
    sum(z / pow(greatest(d, 0.01), 2)) / sum(1 / pow(greatest(d, 0.01), 2)) AS z
FROM (
    SELECT z, c + k % 7 - 3 AS cell_col, r + k // 7 - 3 AS cell_row,
        sqrt(pow(x - {sql.centre_x(zoom=16)}, 2) + pow(y - {sql.centre_y(zoom=16)}, 2)) AS d
    FROM (SELECT x, y, z, {sql.cell(16, "c", "r")}, unnest(range(49)) AS k FROM {sql.DISTINCT_POINTS} WHERE class_code = 2))
WHERE d <= 5 GROUP BY ALL"""
