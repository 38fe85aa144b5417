"""Streaming aggregation of daily point counts from incoming LAS files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from terrafold.functions.scalars import utc_day
from terrafold.operators.deliveries import point_totals
from terrafold.sources import las
from terrafold.streaming.sinks import read_latest_records, write_stream

_DAY_KEY = ["received_on"]


def start(files: DataFrame, folder: str) -> list[StreamingQuery]:
    """Stream daily totals to `folder`/days, and record unreadable files with a reason in `folder`/quarantine.

    The input stream contains either las_files rows or file listings from `inbox.FileArrivals`.
    """
    if "content" in files.columns:
        files_with_status = las.validate_contents(files)
        id_cols = ["file_id", "file_name"]
    else:
        files_with_status = las.with_headers(files)
        id_cols = ["path"]
    daily_totals = files_with_status.groupBy(
        utc_day("received_at").alias("received_on")
    ).agg(*point_totals())
    rejected = files_with_status.where(~las.is_readable()).select(
        *id_cols, col("status").alias("reason")
    )
    return [
        write_stream(daily_totals, f"{folder}/days", _DAY_KEY),
        write_stream(rejected, f"{folder}/quarantine"),
    ]


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest files_read, files_rejected and num_points totals for each UTC arrival date."""
    return read_latest_records(spark, f"{folder}/days", _DAY_KEY).select(
        *_DAY_KEY, "files_read", "files_rejected", "num_points"
    )
