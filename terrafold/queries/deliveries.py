"""Queries that validate, read and export LAS files. The las_files table stores a delivery, one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from terrafold.functions.grid import TILE_KEYS
from terrafold.operators import deliveries, points
from terrafold.plans.count import count_delivery
from terrafold.plans.point_tables import load_delivery
from terrafold.queries.inputs import unpack_delivery, resolve_output_folder
from terrafold.sources import las
from terrafold.sources.manifest import write_report
from terrafold.sources.tables import read_table

EXPORT_ZOOM = 17
OVERLAP_ZOOM = 15


def _read_delivery_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return las.read_headers(spark, unpack_delivery(spark, data_dir)).withColumn(
        "file_id", las.archived_file_id()
    )


def count_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the total point count of all readable files and the numbers of files read and rejected."""
    return count_delivery(
        spark,
        unpack_delivery(spark, data_dir),
        resolve_output_folder(spark, output_dir, "rejected-files"),
    )


def _unsigned_int_sql(offset: int, size: int) -> str:
    hex_digits = " || ".join(
        f"substr(head, {2 * (offset + byte) + 1}, 2)" for byte in reversed(range(size))
    )
    return f"('0x' || {hex_digits})::UBIGINT::HUGEINT"


FILE_POINTS_SQL = f"""
SELECT received_at, CASE WHEN head LIKE '4C415346%' AND size >= if(is_long, 375, 227) AND {_unsigned_int_sql(104, 1)} <= 3
    AND record >= 20 AND size >= {_unsigned_int_sql(96, 4)} + n * record THEN n END AS points
FROM (
    SELECT received_at, octet_length(content) AS size, rpad(hex(content), 750, '0') AS head,
        {_unsigned_int_sql(25, 1)} = 4 AS is_long, {_unsigned_int_sql(105, 2)} AS record,
        if(is_long, {_unsigned_int_sql(247, 8)}, {_unsigned_int_sql(107, 4)}) AS n
    FROM las_files)"""

COUNT_POINTS_SQL = f"""
SELECT coalesce(sum(points), 0)::BIGINT AS num_points, count(points) AS files_read,
    count(*) - count(points) AS files_rejected
FROM ({FILE_POINTS_SQL})"""


def las_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation status and header fields of each file, flagging byte-identical duplicates."""
    header_columns = [
        "status",
        "version",
        "point_format",
        "record_length",
        "num_points",
        "epsg",
    ]
    flagged = deliveries.flag_duplicate_files(
        _read_delivery_headers(spark, data_dir),
        "file_id",
        among=las.has_archived_content(),
    )
    return flagged.select("file_id", *header_columns, "copy_of")


def las_read_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read x, y and z of every record in the readable files, in each file's native units."""
    headers = _read_delivery_headers(spark, data_dir)
    write_report(
        deliveries.rejected_files(headers),
        resolve_output_folder(spark, output_dir, "rejected-files"),
    )
    return las.read_points(headers, keep=["file_id"])


def las_reproject_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject every record with a known CRS to longitude/latitude and Web Mercator."""
    headers = _read_delivery_headers(spark, data_dir)
    write_report(
        deliveries.rejected_files(headers, need_crs=True),
        resolve_output_folder(spark, output_dir, "rejected-files"),
    )
    reprojected = points.reproject(
        las.read_points(headers.dropna(subset="epsg"), keep=["file_id"])
    )
    return reprojected.select("file_id", "record_no", "lon", "lat", "x", "y", "z")


def load_las_all_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the second delivery into one table with attributes, including newer formats and southern-hemisphere CRSs."""
    delivery_folder = unpack_delivery(spark, data_dir, "las_second_delivery")
    return load_delivery(
        spark,
        delivery_folder,
        resolve_output_folder(spark, output_dir, "loaded"),
        las.archived_file_id(),
    )


def delivery_height_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vertical offset of the second delivery above the first where they overlap.

    This is the height discontinuity that merging the deliveries would introduce.
    """

    def read_reprojected(table: str) -> DataFrame:
        headers = las.read_headers(
            spark, unpack_delivery(spark, data_dir, table), extended=True
        )
        return points.filter_usable(
            points.reproject(las.read_points(headers.dropna(subset="epsg")))
        )

    return deliveries.compute_height_offsets(
        read_reprojected("las_files"),
        read_reprojected("las_second_delivery"),
        OVERLAP_ZOOM,
    )


def las_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's declared bounding box contains all of its points.

    Pruning files by bounding box would miss any points outside it.
    """
    return deliveries.audit_bounding_boxes(
        _read_delivery_headers(spark, data_dir), "file_id"
    )


def las_retile_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the points as LAS files partitioned by zoom-17 tile, then read them back and summarize each tile."""
    folder = resolve_output_folder(spark, output_dir, "las-tiles")
    in_range_points = read_table(spark, data_dir, "lidar_points").where(
        F.abs("z") < las.MAX_HEIGHT_M
    )
    las.write_tiles(points.deduplicate_usable(in_range_points), folder, EXPORT_ZOOM)
    headers = las.read_headers(spark, folder).withColumns(las.tile_of_file())
    bounds = [
        agg_fn(axis).alias(f"{prefix}_{axis}")
        for axis in "xy"
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    file_count = count_if(col("record_no") == 0).alias("files")
    points_by_tile = las.read_points(headers, keep=TILE_KEYS).groupBy(*TILE_KEYS)
    return points_by_tile.agg(
        count("*").alias("num_points"), *bounds, avg("z").alias("mean_z"), file_count
    )
