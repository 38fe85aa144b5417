"""Queries that compare the crests in the dike_lines table with the elevation layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.operators import dikes
from terrafold.queries import sql
from terrafold.queries.inputs import resolve_output_folder
from terrafold.sources.manifest import write_report
from terrafold.sources.tables import read_layer, read_table


def dike_crest_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the elevation and margin over design height at every metre of each crest, and report invalid dikes."""
    lines = read_table(spark, data_dir, "dike_lines")
    write_report(
        dikes.invalid(lines), resolve_output_folder(spark, output_dir, "invalid-dikes")
    )
    return dikes.compute_crest_profile(lines, read_layer(spark, data_dir))


DIKE_CREST_PROFILE_SQL = f"""
WITH segments AS (
    SELECT *, sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)) AS length
    FROM (
        SELECT dike_id, design_z, unnest(range(len(crest) - 1)) AS i, unnest(crest[:-2]) AS a, unnest(crest[2:]) AS b
        FROM dike_lines WHERE {sql.is_valid("crest", 2)})),
measured AS (SELECT *, sum(length) OVER (PARTITION BY dike_id ORDER BY i) AS reached FROM segments),
stations AS (
    SELECT *, if(length = 0, 0, (reached - station_m) / length) AS t,
        b.x + t * (a.x - b.x) AS x, b.y + t * (a.y - b.y) AS y
    FROM (
        SELECT *, unnest(range(floor(reached - length)::BIGINT, floor(reached)::BIGINT + 1)) AS station_m FROM measured)
    QUALIFY row_number() OVER (PARTITION BY dike_id, station_m ORDER BY i) = 1)
SELECT dike_id, station_m, x, y, z, z - design_z AS margin_m
FROM (SELECT *, {sql.cell(18)} FROM stations) LEFT JOIN {sql.cells()} USING (cell_col, cell_row)"""


def dike_low_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections of at least three consecutive stations where a dike is below its design height."""
    lines = read_table(spark, data_dir, "dike_lines").dropna(subset="design_z")
    return dikes.find_low_sections(
        dikes.compute_crest_profile(lines, read_layer(spark, data_dir)), min_stations=3
    )


DIKE_LOW_STRETCHES_SQL = f"""
SELECT dike_id, min(station_m) AS from_m, max(station_m) AS to_m, first(station_m ORDER BY z, station_m) AS worst_m,
    max(-margin_m) AS max_deficit_m, avg(-margin_m) AS mean_deficit_m
FROM (
    SELECT *, station_m - row_number() OVER (PARTITION BY dike_id ORDER BY station_m) AS run
    FROM ({DIKE_CREST_PROFILE_SQL}) WHERE margin_m < 0)
GROUP BY dike_id, run HAVING count(*) >= 3"""


def dike_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crest settlement between the dem-prior and dem layers, as an early warning before a dike is too low."""
    prior_dem = read_layer(spark, data_dir, "dem-prior")
    current_dem = read_layer(spark, data_dir)
    return dikes.compute_settlement(
        read_table(spark, data_dir, "dike_lines"), prior_dem, current_dem
    )


DIKE_SETTLEMENT_SQL = f"""
WITH profile AS (SELECT dike_id, station_m, z AS new_z, {sql.cell(18)} FROM ({DIKE_CREST_PROFILE_SQL})),
changes AS (SELECT *, z - new_z AS sunk FROM profile LEFT JOIN {sql.cells("dem-prior")} USING (cell_col, cell_row))
SELECT dike_id, count(*) AS stations, count(sunk) AS compared_stations, avg(sunk) AS mean_settlement_m,
    max(sunk) AS max_settlement_m, first(station_m ORDER BY sunk DESC, station_m) FILTER (sunk IS NOT NULL) AS worst_m
FROM changes GROUP BY dike_id"""
