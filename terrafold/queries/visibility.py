"""Visibility queries on the `dem` elevation layer, for a single viewpoint or the observers in the viewers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrafold.functions.grid import BASE_ZOOM, CELL_KEYS, TILE_KEYS
from terrafold.operators import dikes, lookouts, sightlines, siting, squares
from terrafold.operators.tiles import with_level, to_cells
from terrafold.plans.viewshed import DEFAULT_VIEWPOINT, compute_viewshed_tiles
from terrafold.queries import sql
from terrafold.queries.inputs import create_output_catalog
from terrafold.session import materialize
from terrafold.sources.tables import read_layer, read_table


def _read_lookouts_and_dem(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dem = read_layer(spark, data_dir)
    return lookouts.locate_observers(read_table(spark, data_dir, "viewers"), dem), dem


def viewshed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each data cell's visibility from the default viewpoint, with no distance limit."""
    cells = to_cells(
        compute_viewshed_tiles(read_layer(spark, data_dir), [DEFAULT_VIEWPOINT]),
        "visible",
    )
    return cells.withColumn("visible", col("visible").cast("int"))


def viewer_eye_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observer's DEM position and eye elevation, or a status explaining why placement failed."""
    observers = lookouts.place(
        read_table(spark, data_dir, "viewers"), read_layer(spark, data_dir)
    )
    return observers.select(
        "viewer_id", "status", "x", "y", *CELL_KEYS, "ground_z", "eye_z"
    )


VIEWER_EYE_POSITIONS_SQL = f"""
SELECT viewer_id, CASE WHEN x IS NULL THEN 'no_position' WHEN tile_col IS NULL THEN 'no_tile'
        WHEN z IS NULL THEN 'nodata' ELSE 'placed' END AS status,
    x, y, cell_col, cell_row, z AS ground_z, z + coalesce(height_m, 1.5) AS eye_z
FROM (
    SELECT *, abs(lon) < 180 AND abs(lat) <= 85 AS known, if(known, 6378137 * radians(lon), NULL) AS x,
        if(known, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)), NULL) AS y, {sql.cell(18)}
    FROM viewers)
LEFT JOIN {sql.cells()} USING (cell_col, cell_row)
LEFT JOIN {sql.tiles()} ON tile_col = cell_col // 256 AND tile_row = cell_row // 256"""


def viewshed_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observer's viewshed size within its range, and how much of it depends on missing data."""
    return lookouts.compute_viewshed_sizes(*_read_lookouts_and_dem(spark, data_dir))


def viewshed_many_viewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the observers in range of each cell and those with line of sight, and write `visible` as a layer."""
    viewsheds = materialize(sightlines.views(*_read_lookouts_and_dem(spark, data_dir)))
    layer = with_level(
        lookouts.union_viewsheds(viewsheds), "lookouts-viewshed", BASE_ZOOM
    )
    create_output_catalog(
        spark,
        output_dir,
        layer,
        squares.with_tile(viewsheds).select(*TILE_KEYS).distinct().count(),
    )
    return lookouts.count_observers_per_cell(viewsheds).withColumn(
        "visible", (col("seen_by") > 0).cast("int")
    )


def viewshed_needed_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum visible target height for in-range cells that are hidden from every observer."""
    return lookouts.compute_min_visible_heights(
        *_read_lookouts_and_dem(spark, data_dir)
    )


def viewshed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observer's viewshed between the `dem-prior` and `dem` layers."""
    prior_dem = read_layer(spark, data_dir, "dem-prior")
    current_dem = read_layer(spark, data_dir)
    return lookouts.compare_viewsheds(
        read_table(spark, data_dir, "viewers"), prior_dem, current_dem
    )


def viewer_intervisibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check line of sight between pairs of observers within 500 m of each other."""
    return lookouts.compute_intervisibility(
        *_read_lookouts_and_dem(spark, data_dir), max_distance_m=500.0
    )


def dike_watch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each dike crest is visible to the observers."""
    crests = dikes.valid(read_table(spark, data_dir, "dike_lines"))
    return lookouts.compute_dike_visibility(
        crests, *_read_lookouts_and_dem(spark, data_dir)
    )


def viewer_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of observers covering most of the terrain, each adding at least 2,000 visible cells."""
    return siting.select_observers(
        sightlines.views(*_read_lookouts_and_dem(spark, data_dir)), min_gain=2000
    )
