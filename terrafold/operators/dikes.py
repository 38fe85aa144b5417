"""Sample elevations along dike crests at stations one metre apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from terrafold.functions import geometry, grid
from terrafold.functions.grid import BASE_ZOOM
from terrafold.functions.scalars import explode_range, floor_div, named
from terrafold.operators.tiles import filter_by_tiles, sample, sample_sparse
from terrafold.session import materialize, task_count

STATIONS_PER_CHUNK = 4096


def _validation_error() -> Column:
    return geometry.shape_invalid_reason(col("crest"), min_vertices=2)


def valid(dikes: DataFrame) -> DataFrame:
    """Return the dikes whose crest has at least two vertices, all within the map bounds."""
    return dikes.where(_validation_error().isNull())


def invalid(dikes: DataFrame) -> DataFrame:
    """Return dike_id and reason for each dike whose crest fails validation."""
    return dikes.select("dike_id", _validation_error().alias("reason")).dropna()


def generate_stations(
    dikes: DataFrame, chunk_size: int = STATIONS_PER_CHUNK
) -> DataFrame:
    """Return dike_id, design_z, station_m, x and y at every whole metre along each valid crest."""
    edges = posexplode(geometry.edges(col("crest"), closed=False)).alias(
        "number", "edge"
    )
    preceding_window = (
        Window.partitionBy("dike_id")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measured_edges = (
        valid(dikes)
        .select("dike_id", "design_z", edges)
        .select("dike_id", "design_z", "number", "edge.*")
        .selectExpr("*", "sqrt(pow(x1 - x0, 2) + pow(y1 - y0, 2)) AS length_m")
        .withColumn(
            "start_m", coalesce(F.sum("length_m").over(preceding_window), lit(0.0))
        )
        .selectExpr(
            "*",
            "if(number = 0, 0, floor(start_m) + 1) AS first_m",
            "floor(start_m + length_m) AS last_m",
        )
    )
    # An edge can be many kilometres long, so repartition it in chunks before exploding it into one row per metre.
    return (
        measured_edges.withColumn(
            "chunk_m", explode_range(col("first_m"), col("last_m"), chunk_size)
        )
        .repartition(task_count(dikes.sparkSession), "dike_id", "chunk_m")
        .selectExpr(
            "*",
            f"explode(sequence(chunk_m, least(chunk_m + {chunk_size - 1}, last_m))) AS station_m",
        )
        .selectExpr(
            "*", "coalesce(try_divide(station_m - start_m, length_m), 0) AS share"
        )
        .selectExpr(
            "dike_id",
            "design_z",
            "station_m",
            "x0 + share * (x1 - x0) AS x",
            "y0 + share * (y1 - y0) AS y",
        )
    )


def compute_crest_profile(dikes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each station with the z of its cell (null for nodata) and its margin_m above the design height."""
    stations = materialize(
        generate_stations(dikes).withColumns(grid.point_to_cell(BASE_ZOOM))
    )
    margin = (col("z") - col("design_z")).alias("margin_m")
    return sample_sparse(stations, tiles, "z").select(
        "dike_id", "station_m", "x", "y", "z", margin
    )


def compute_settlement(
    dikes: DataFrame, old_tiles: DataFrame, new_tiles: DataFrame
) -> DataFrame:
    """Return each valid dike's station count, the count with data in both layers, and their mean and max settlement.

    worst_m is the station with the largest settlement, the first on ties. A raised crest has negative settlement.
    """
    stations = materialize(
        generate_stations(dikes).withColumns(grid.point_to_cell(BASE_ZOOM))
    )
    crest_tile_keys = stations.select(*named(grid.cell_to_tile()))
    for column_name, tiles in (("old_z", old_tiles), ("new_z", new_tiles)):
        stations = sample(
            stations, filter_by_tiles(tiles, crest_tile_keys), column_name
        ).drop("has_tile")
    return stations.groupBy("dike_id").agg(
        expr("count(*) AS stations"),
        expr("count(old_z - new_z) AS compared_stations"),
        expr("avg(old_z - new_z) AS mean_settlement_m"),
        expr("max(old_z - new_z) AS max_settlement_m"),
        expr(
            "min_by(station_m, (new_z - old_z, station_m)) FILTER (WHERE old_z - new_z IS NOT NULL) AS worst_m"
        ),
    )


def find_low_sections(
    profile: DataFrame, min_stations: int, chunk_size: int = STATIONS_PER_CHUNK
) -> DataFrame:
    """Return the maximal runs of at least `min_stations` stations below the design height, with their deficits.

    Runs are first found within each chunk of a dike. Only those that touch a chunk boundary are compared dike-wide.
    """
    station = col("station_m")
    low_stations = profile.where(col("margin_m") < 0).withColumn(
        "chunk", floor_div(station, chunk_size)
    )
    run_id = station - row_number().over(
        Window.partitionBy("dike_id", "chunk").orderBy(station)
    )
    partial_runs = (
        low_stations.withColumn("run", run_id)
        .groupBy("dike_id", "chunk", "run")
        .agg(
            F.min(station).alias("from_m"),
            F.max(station).alias("to_m"),
            F.min(struct("z", station, "margin_m")).alias("worst"),
            F.sum("margin_m").alias("margins"),
        )
    )
    # Partial runs that touch a chunk boundary get a null chunk and inherit the from_m of the first part of their run.
    is_interior = (col("from_m") % chunk_size > 0) & (
        col("to_m") % chunk_size < chunk_size - 1
    )
    run_window = Window.partitionBy("dike_id", "chunk").orderBy("from_m")
    is_run_start = ~lag("to_m").over(run_window).eqNullSafe(col("from_m") - 1)
    station_count = col("to_m") - col("from_m") + 1
    return (
        partial_runs.withColumn("chunk", when(is_interior, col("chunk")))
        .withColumn("run", when(is_run_start, col("from_m")))
        .withColumn("from_m", F.max("run").over(run_window))
        .groupBy("dike_id", "chunk", "from_m")
        .agg(
            F.max("to_m").alias("to_m"),
            F.min("worst").alias("worst"),
            F.sum("margins").alias("margins"),
        )
        .where(station_count >= min_stations)
        .select(
            "dike_id",
            "from_m",
            "to_m",
            col("worst.station_m").alias("worst_m"),
            (-col("worst.margin_m")).alias("max_deficit_m"),
            (-col("margins") / station_count).alias("mean_deficit_m"),
        )
    )
