"""Profiling, cleaning and quality-check queries for the lidar_points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrafold.functions.grid import TILE_KEYS
from terrafold.operators import flight_lines, ground, heights, neighbours, points
from terrafold.operators.tiles import with_level, from_cells
from terrafold.plans.point_store import PointStore
from terrafold.queries import sql
from terrafold.queries.inputs import (
    read_distinct_points,
    create_output_catalog,
    resolve_output_folder,
    read_valid_points,
)
from terrafold.session import materialize
from terrafold.sources.tables import read_layer, read_table


def point_tile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per zoom-18 tile and flag tiles with enough points to triangulate."""
    return points.count_points_per_tile(read_valid_points(spark, data_dir))


POINT_TILE_BINS_SQL = f"""
SELECT {sql.tile()}, count(*) AS num_points, count(DISTINCT (x, y)) AS positions,
    min(z) AS min_z, avg(z) AS mean_z, max(z) AS max_z, count(*) >= 3 AS kept
FROM {sql.VALID_POINTS} GROUP BY ALL"""


def choose_base_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest zoom whose cell width does not exceed the median point spacing."""
    return points.suggest_base_zoom(read_valid_points(spark, data_dir))


CHOOSE_BASE_ZOOM_SQL = f"""
SELECT *, list_filter(range(64), lambda zoom: {sql.width("zoom")} <= spacing_m)[1]::INT AS base_zoom
FROM (
    SELECT count(*) AS tiles, {sql.nearest_rank_percentile("spacing", 50)} AS spacing_m
    FROM (SELECT {sql.width(10)} / sqrt(num_points) AS spacing FROM ({POINT_TILE_BINS_SQL}) WHERE kept))"""


def point_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the points into a new store twice to simulate a retry, then reconcile row counts per sheet."""
    raw_points = read_table(spark, data_dir, "lidar_points")
    store = PointStore(spark, resolve_output_folder(spark, output_dir, "point-store"))
    store.load(raw_points)
    store.load(raw_points)
    return store.account_for(raw_points)


POINT_STORE_LOAD_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN x + y + z IS NULL THEN 'missing'
        WHEN NOT (isfinite(x) AND isfinite(y) AND isfinite(z)) THEN 'not_finite'
        WHEN {sql.IS_VALID_POINT} THEN 'stored' ELSE 'off_grid' END AS fate
    FROM lidar_points)
SELECT sheet_id, count(*) AS rows_in, count(*) - count(DISTINCT point_id) AS repeats,
    count(DISTINCT point_id) FILTER (fate = 'missing') AS missing,
    count(DISTINCT point_id) FILTER (fate = 'not_finite') AS not_finite,
    count(DISTINCT point_id) FILTER (fate = 'off_grid') AS off_grid,
    count(DISTINCT point_id) FILTER (fate = 'stored') AS stored,
    count(DISTINCT (floor((x + {sql.HALF_WORLD_M}) / {sql.width(10)}), floor(({sql.HALF_WORLD_M} - y) / {sql.width(10)})))
        FILTER (fate = 'stored') AS tiles
FROM judged GROUP BY ALL"""


def point_cell_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute density, elevation and intensity statistics per zoom-16 cell and write `max_z` as a layer."""
    denoised_points = points.remove_noise(read_table(spark, data_dir, "lidar_points"))
    cell_stats = materialize(
        points.compute_cell_statistics(
            points.deduplicate_usable(denoised_points), zoom=16
        )
    )
    create_output_catalog(
        spark, output_dir, with_level(from_cells(cell_stats, "max_z"), "surface", 16)
    )
    return cell_stats


POINT_CELL_STATS_SQL = f"""
SELECT {sql.cell(16)}, count(*) AS num_points, count(*) FILTER (return_number = 1) AS first_returns,
    min(z) AS min_z, avg(z) AS mean_z, max(z) AS max_z, avg(intensity) AS mean_intensity
FROM {sql.DISTINCT_POINTS} WHERE coalesce(class_code, 0) NOT IN (7, 18) GROUP BY ALL"""


def thin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the lowest point per voxel (one zoom-16 cell wide, 1 m tall) to even out point density."""
    return points.thin(read_distinct_points(spark, data_dir), zoom=16)


THIN_POINTS_SQL = f"""
SELECT point_id, x, y, z, count(*) OVER box AS stands_for
FROM (SELECT *, {sql.cell(16)} FROM {sql.DISTINCT_POINTS})
WINDOW box AS (PARTITION BY cell_col, cell_row, floor(z))
QUALIFY row_number() OVER (box ORDER BY z, point_id) = 1"""


def isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier points with fewer than three neighbours within 6 m."""
    return neighbours.find_isolated_points(
        read_distinct_points(spark, data_dir), radius_m=6.0, min_neighbours=3
    )


ISOLATED_POINTS_SQL = f"""
WITH p AS (SELECT point_id, x, y, z, floor(x / 6) AS c, floor(y / 6) AS r FROM {sql.DISTINCT_POINTS}),
around AS (SELECT *, unnest(range(9)) AS k FROM p)
SELECT a.point_id, (count(*) - 1)::INT AS neighbours, a.x, a.y, a.z
FROM around a JOIN p b ON b.c = a.c + k % 3 - 1 AND b.r = a.r + k // 3 - 1
WHERE pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2) <= 36
GROUP BY ALL HAVING count(*) <= 3"""


def building_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster building returns with a 5 m linkage distance and keep clusters of at least ten points."""
    building_points = read_distinct_points(
        spark, data_dir, f"class_code = {points.BUILDING}"
    )
    return neighbours.cluster_by_distance(building_points, link_m=5.0).where(
        col("num_points") >= 10
    )


def ground_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point as ground or non-ground, ignoring its existing class code."""
    unlabelled = read_valid_points(spark, data_dir).select(
        "point_id", "x", "y", "z", "return_number", "return_count"
    )
    return ground.classify_ground(unlabelled).select("point_id", "is_ground")


def _compute_flight_line_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_lines.compute_line_heights(
        read_distinct_points(spark, data_dir, f"class_code = {points.GROUND}"), zoom=15
    )


def flight_line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertical offsets between flight lines whose ground returns overlap in at least ten zoom-15 cells."""
    return flight_lines.offsets(
        _compute_flight_line_heights(spark, data_dir), min_cells=10
    )


FLIGHT_LINE_OFFSETS_SQL = f"""
WITH h AS (
    SELECT flight_line_id AS line, {sql.cell(15)}, avg(z) AS z FROM {sql.DISTINCT_POINTS} WHERE class_code = 2 GROUP BY ALL)
SELECT a.line AS line_a, b.line AS line_b, count(*) AS shared_cells, avg(a.z - b.z) AS mean_dz,
    sqrt(avg(pow(a.z - b.z, 2))) AS rms_dz
FROM h a JOIN h b USING (cell_col, cell_row) WHERE a.line < b.line GROUP BY ALL HAVING count(*) >= 10"""


def flight_line_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vertical correction per flight line that best aligns overlapping lines (strip adjustment)."""
    return flight_lines.compute_strip_adjustment(
        _compute_flight_line_heights(spark, data_dir)
    )


def point_height_above_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's height above the underlying cell of the `dem` layer."""
    normalised = heights.with_height_above_ground(
        read_distinct_points(spark, data_dir), read_layer(spark, data_dir)
    )
    return normalised.select("point_id", "ground_z", "height_m")


_POINTS_WITH_DEM = f"(SELECT *, {sql.cell(18)} FROM {sql.DISTINCT_POINTS}) p LEFT JOIN {sql.cells()} d USING (cell_col, cell_row)"
POINT_HEIGHT_ABOVE_GROUND_SQL = (
    f"SELECT point_id, d.z AS ground_z, p.z - d.z AS height_m FROM {_POINTS_WITH_DEM}"
)


def canopy_height_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute canopy height and cover per zoom-14 cell, including both trees and buildings."""
    denoised_points = points.remove_noise(
        read_table(spark, data_dir, "lidar_points").where("return_number = 1")
    )
    return heights.compute_canopy_metrics(
        points.deduplicate_usable(denoised_points),
        read_layer(spark, data_dir),
        zoom=14,
        cover_height_m=2.0,
    )


CANOPY_HEIGHT_CELLS_SQL = f"""
SELECT c AS cell_col, r AS cell_row, count(*) AS first_returns, avg((h > 2)::INT) AS cover, max(h) AS max_height,
    {sql.nearest_rank_percentile("h", 95)} AS p95_height
FROM (
    SELECT cell_col // 16 AS c, cell_row // 16 AS r, greatest(p.z - d.z, 0) AS h FROM {_POINTS_WITH_DEM}
    WHERE d.z IS NOT NULL AND return_number = 1 AND coalesce(class_code, 0) NOT IN (7, 18))
GROUP BY c, r"""


def survey_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dry-land blocks with no first returns per `dem` tile and flag tiles that need to be reflown."""
    first_returns = read_distinct_points(spark, data_dir, "return_number = 1")
    return heights.find_coverage_gaps(
        first_returns, read_layer(spark, data_dir), block_zoom=14, max_gap_percent=10
    )


SURVEY_COVERAGE_GAPS_SQL = f"""
WITH hits AS (SELECT {sql.cell(14, "c", "r")}, count(*) AS n FROM {sql.DISTINCT_POINTS} WHERE return_number = 1 GROUP BY ALL),
land AS (SELECT cell_col // 16 AS c, cell_row // 16 AS r, count(*) = 256 AS dry FROM {sql.cells()} GROUP BY ALL),
blocks AS (SELECT c // 16 AS tile_col, r // 16 AS tile_row, n, dry FROM hits FULL JOIN land USING (c, r))
SELECT tile_col, tile_row, coalesce(sum(n), 0)::BIGINT AS first_returns,
    first_returns / pow({sql.width(10)}, 2) AS density,
    count(*) FILTER (dry)::INT AS dry_blocks, count(*) FILTER (dry AND n IS NULL)::INT AS gap_blocks,
    10 * gap_blocks > dry_blocks AS refly
FROM {sql.tiles()} LEFT JOIN blocks USING (tile_col, tile_row) GROUP BY tile_col, tile_row"""


def approx_covered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct zoom-16 cells covered, by flight date."""
    return points.estimate_daily_coverage(read_valid_points(spark, data_dir), zoom=16)


def approx_tile_height_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of point height per tile."""
    return points.estimate_height_percentiles(
        read_valid_points(spark, data_dir), percents=(5, 50, 95)
    )


def sample_points_for_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 points per tile."""
    sampled_points = points.sample_per_tile(
        read_distinct_points(spark, data_dir), size=200
    )
    return sampled_points.select(*TILE_KEYS, "draw_no", "weight", "point_id", "z")
