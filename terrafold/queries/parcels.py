"""Queries that overlay the polygons in the parcels table on the points and the elevation layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.operators import parcels
from terrafold.operators.tiles import summarize
from terrafold.queries import sql
from terrafold.queries.inputs import resolve_output_folder, read_valid_points
from terrafold.sources.manifest import write_report
from terrafold.sources.tables import read_layer, read_table

_PARCEL_BOUNDS = f"""(
    SELECT parcel_id, ring, list_min([p.x FOR p IN ring]) AS west, list_max([p.x FOR p IN ring]) AS east,
        list_min([p.y FOR p IN ring]) AS south, list_max([p.y FOR p IN ring]) AS north
    FROM parcels WHERE {sql.is_valid("ring", 3)})"""
_CELL_CENTRES = (
    f"(SELECT *, {sql.centre_x()} AS x, {sql.centre_y()} AS y FROM {sql.cells()})"
)


def _points_in_parcels_sql(points_sql: str) -> str:
    return f"""(
        WITH edges AS (SELECT parcel_id, east, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM {_PARCEL_BOUNDS}),
        positions AS MATERIALIZED (SELECT * FROM {points_sql}),
        crossings AS MATERIALIZED (
            SELECT parcel_id, east, y, a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y) AS crossing_x
            FROM (SELECT DISTINCT y FROM positions) JOIN edges ON y >= least(a.y, b.y) AND y < greatest(a.y, b.y))
        SELECT parcel_id, p.* FROM positions p JOIN crossings USING (y)
        WHERE x BETWEEN crossing_x AND east GROUP BY ALL HAVING count(*) % 2 = 1)"""


def clip_points_to_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the points inside each parcel, and write parcels with an invalid ring to a separate report."""
    polygons = read_table(spark, data_dir, "parcels")
    write_report(
        parcels.invalid(polygons),
        resolve_output_folder(spark, output_dir, "invalid-parcels"),
    )
    points = read_valid_points(spark, data_dir).select("point_id", "x", "y", "z")
    return parcels.clip_points(points, polygons).select("parcel_id", "point_id", "z")


CLIP_POINTS_TO_PARCELS_SQL = f"""
SELECT parcel_id, point_id, z FROM {_points_in_parcels_sql(f"(SELECT point_id, x, y, z FROM {sql.DISTINCT_POINTS})")}"""


def parcel_elevation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics of the dem layer for each parcel."""
    return parcels.compute_elevation_statistics(
        read_table(spark, data_dir, "parcels"), read_layer(spark, data_dir)
    )


PARCEL_ELEVATION_STATS_SQL = f"""
SELECT parcel_id, land_use, valid, count(z) AS data_cells, min(z) AS min_z, avg(z) AS mean_z,
    {sql.nearest_rank_percentile("z", 50)} AS median_z, max(z) AS max_z
FROM (SELECT parcel_id, {sql.label("land_use")} AS land_use, {sql.is_valid("ring", 3)} AS valid FROM parcels)
LEFT JOIN {_points_in_parcels_sql(_CELL_CENTRES)} USING (parcel_id) GROUP BY parcel_id, land_use, valid"""


def read_layer_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crop the dem layer to each parcel's bounding box, write the crops, and return statistics for each one."""
    crops = parcels.read_windows(
        read_table(spark, data_dir, "parcels"), read_layer(spark, data_dir)
    )
    return summarize(
        write_report(crops, resolve_output_folder(spark, output_dir, "windows"))
    ).drop("min_z", "max_z")


READ_LAYER_WINDOWS_SQL = f"""
WITH lines AS (SELECT tile_col, tile_row, unnest(range(256)) AS i FROM {sql.tiles()}),
across AS (
    SELECT parcel_id, tile_col, tile_row, min(tile_col * 256 + i) AS first_col, count(*)::INT AS n_cols
    FROM lines JOIN {_PARCEL_BOUNDS} ON {sql.centre_x("tile_col * 256 + i")} BETWEEN west AND east GROUP BY ALL),
down AS (
    SELECT parcel_id, tile_col, tile_row, min(tile_row * 256 + i) AS first_row, count(*)::INT AS n_rows
    FROM lines JOIN {_PARCEL_BOUNDS} ON {sql.centre_y("tile_row * 256 + i")} BETWEEN south AND north GROUP BY ALL),
data AS (
    SELECT parcel_id, cell_col // 256 AS tile_col, cell_row // 256 AS tile_row, count(*) AS n, avg(z) AS mean_z
    FROM {_CELL_CENTRES} JOIN {_PARCEL_BOUNDS} ON x BETWEEN west AND east AND y BETWEEN south AND north GROUP BY ALL)
SELECT parcel_id, tile_col, tile_row, first_col, first_row, n_cols, n_rows, coalesce(n, 0) AS data_cells, mean_z
FROM across JOIN down USING (parcel_id, tile_col, tile_row) LEFT JOIN data USING (parcel_id, tile_col, tile_row)"""
