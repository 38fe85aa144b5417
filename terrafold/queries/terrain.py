"""Terrain analysis, change detection and quality-check queries for the `dem` elevation layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, nanvl, transform

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, TILE_KEYS
from terrafold.functions.scalars import named
from terrafold.operators import breaklines, contours, heights, mesh, resample, terrain
from terrafold.operators.tiles import with_level
from terrafold.queries import sql
from terrafold.queries.inputs import create_output_catalog, resolve_output_folder
from terrafold.session import materialize
from terrafold.sources.manifest import write_report
from terrafold.sources.tables import read_layer, read_table


def slope_aspect_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slope and aspect for every cell whose eight neighbours all have data."""
    return terrain.compute_slope_and_aspect(read_layer(spark, data_dir))


_GRADIENTS = f"""(
    SELECT cell_col, cell_row, ((n[3] + 2 * n[6] + n[9]) - (n[1] + 2 * n[4] + n[7])) / (8 * {sql.width(18)}) AS p,
        ((n[1] + 2 * n[2] + n[3]) - (n[7] + 2 * n[8] + n[9])) / (8 * {sql.width(18)}) AS q
    FROM (
        SELECT cell_col + 1 - k % 3 AS cell_col, cell_row + 1 - k // 3 AS cell_row,
            [{", ".join(f"max(z) FILTER (k = {k})" for k in range(9))}] AS n
        FROM (SELECT *, unnest(range(9)) AS k FROM {sql.cells()}) GROUP BY 1, 2 HAVING count(*) = 9))"""

SLOPE_ASPECT_CELLS_SQL = f"""
SELECT cell_col, cell_row, degrees(atan(sqrt(p * p + q * q))) AS slope_deg,
    if(p = 0 AND q = 0, NULL, (degrees(atan2(-p, -q)) + 360) % 360) AS aspect_deg
FROM {_GRADIENTS}"""


def hillshade_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a `hillshade` layer lit from the north-west and return its tiles, with -1 for undefined gradients."""
    shaded_tiles = terrain.hillshade(read_layer(spark, data_dir))
    catalog = create_output_catalog(
        spark, output_dir, with_level(shaded_tiles, "hillshade", BASE_ZOOM)
    )
    shades = transform("cells", lambda shade: nanvl(shade, lit(-1.0)).cast("int"))
    return catalog.scan().select(*TILE_KEYS, shades.alias("shades"))


HILLSHADE_TILES_SQL = f"""
SELECT tile_col, tile_row, list(if(p IS NULL, -1,
    floor(255 * greatest(0, (sqrt(0.5) + (p - q) / 2) / sqrt(1 + p * p + q * q)) + 0.5))::INT ORDER BY i) AS shades
FROM (SELECT tile_col, tile_row, unnest(range(65536)) AS i FROM {sql.tiles()})
LEFT JOIN {_GRADIENTS} ON cell_col = tile_col * 256 + i % 256 AND cell_row = tile_row * 256 + i // 256
GROUP BY tile_col, tile_row"""


def contour_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build contours at 1 m intervals across tiles, write their ordered vertices and return one row per line."""
    contour_pieces = contours.build_contour_pieces(read_layer(spark, data_dir))
    vertices = contours.extract_line_vertices(contour_pieces).sortWithinPartitions(
        "line_id", "vertex_no"
    )
    write_report(vertices, resolve_output_folder(spark, output_dir, "contour-vertices"))
    lines = contours.summarize_lines(contour_pieces)
    return lines.select(
        col("level").alias("level_m"),
        "segments",
        "length_m",
        "closed",
        "min_x",
        "max_y",
    )


def trace_dike_breaklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vertices of dike crest and toe breaklines from the DEM."""
    return breaklines.extract_dike_breaklines(read_layer(spark, data_dir))


def simplify_dem_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the DEM to a triangle mesh with an error of at most 0.25 m at every cell."""
    return mesh.simplify(read_layer(spark, data_dir), max_error_m=0.25)


def dem_change_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cut and fill volumes per tile where `dem` differs from `dem-prior` by more than 0.3 m."""
    prior_dem = read_layer(spark, data_dir, "dem-prior")
    current_dem = read_layer(spark, data_dir)
    return terrain.compute_change_volumes(prior_dem, current_dem, threshold_m=0.3)


DEM_CHANGE_VOLUMES_SQL = f"""
SELECT tile_col, tile_row, count(d) AS compared_cells, avg(d) AS mean_change,
    count(*) FILTER (d > 0.3e0) AS raised_cells, count(*) FILTER (d < -0.3e0) AS lowered_cells,
    sum(if(d > 0.3e0, d, 0)) * pow({sql.width(18)}, 2) AS fill_m3,
    sum(if(d < -0.3e0, -d, 0)) * pow({sql.width(18)}, 2) AS cut_m3
FROM (SELECT DISTINCT tile_col, tile_row FROM raster_tiles WHERE layer_name IN ('dem', 'dem-prior') AND zoom = 18)
LEFT JOIN (
    SELECT cell_col // 256 AS tile_col, cell_row // 256 AS tile_row, a.z - b.z AS d
    FROM {sql.cells()} a JOIN {sql.cells("dem-prior")} b USING (cell_col, cell_row)) USING (tile_col, tile_row)
GROUP BY ALL"""


def dem_seam_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure elevation discontinuities along shared tile edges and flag mean offsets over 0.1 m as seams."""
    return terrain.measure_seam_discontinuities(
        read_layer(spark, data_dir), threshold_m=0.1
    )


DEM_SEAM_STEPS_SQL = f"""
WITH sides AS (SELECT tile_col, tile_row, unnest(['east', 'south']) AS side, unnest([1, 0]) AS e FROM {sql.tiles()}),
edges AS (
    SELECT s.*, unnest(range(256)) AS i FROM sides s
    JOIN {sql.tiles()} n ON n.tile_col = s.tile_col + e AND n.tile_row = s.tile_row + 1 - e),
places AS (SELECT *, tile_col * 256 + if(e = 1, 255, i) AS c, tile_row * 256 + if(e = 1, i, 255) AS r FROM edges)
SELECT tile_col, tile_row, side, count(b.z - a.z)::INT AS pairs, avg(b.z - a.z) AS mean_step,
    max(abs(b.z - a.z)) AS max_abs_step, coalesce(abs(mean_step) > 0.1e0, false) AS seam
FROM places
LEFT JOIN {sql.cells()} a ON a.cell_col = c AND a.cell_row = r
LEFT JOIN {sql.cells()} b ON b.cell_col = c + e AND b.cell_row = r + 1 - e
GROUP BY tile_col, tile_row, side"""


def dem_vertical_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DEM's vertical error against surveyed control points, grouped by land cover."""
    return heights.compute_vertical_accuracy(
        read_table(spark, data_dir, "control_points"), read_layer(spark, data_dir)
    )


DEM_VERTICAL_ACCURACY_SQL = f"""
WITH marks AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT DISTINCT * FROM control_points WHERE isfinite(x) AND isfinite(y) AND isfinite(z))),
errors AS (
    SELECT {sql.label("land_cover")} AS cover, dem_z - z AS e
    FROM marks LEFT JOIN {sql.bilinear("(SELECT id, x, y FROM marks)", "dem_z")} USING (id))
SELECT cover AS land_cover, count(e) AS tested, count(*) - count(e) AS untested, avg(e) AS mean_error,
    sqrt(avg(e * e)) AS rmse, {sql.nearest_rank_percentile("abs(e)", 95)} AS p95_abs_error
FROM errors GROUP BY cover"""


def fill_voids_from_regional(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The cells that layer regional-dem adds in the holes; the whole mosaic is written as layer dem-mosaic."""
    regional_dem = read_layer(spark, data_dir, "regional-dem", 16)
    mosaic = materialize(
        resample.fill_from_coarser(
            read_layer(spark, data_dir), regional_dem, zoom_gap=BASE_ZOOM - 16
        )
    )
    create_output_catalog(
        spark, output_dir, with_level(mosaic, "dem-mosaic", BASE_ZOOM)
    )
    filled_cells = mosaic.select(*TILE_KEYS, inline(arrays_zip("filled", "filled_z")))
    return filled_cells.select(
        *named(grid.flat_index_to_cell("filled")), col("filled_z").alias("z")
    )


FILL_VOIDS_FROM_REGIONAL_SQL = f"""
WITH holes AS (
    SELECT *, {sql.centre_x()} AS x, {sql.centre_y()} AS y
    FROM (
        SELECT cell_col * 4 + k % 4 AS cell_col, cell_row * 4 + k // 4 AS cell_row
        FROM (SELECT *, unnest(range(16)) AS k FROM {sql.cells("regional-dem", 16)}))
    ANTI JOIN {sql.cells()} USING (cell_col, cell_row))
SELECT cell_col, cell_row, z FROM {sql.bilinear("holes", "z", "regional-dem", 16)}"""
