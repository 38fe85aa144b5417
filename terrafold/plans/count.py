"""Job: count the points in a delivery as an initial check that it is readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.operators.deliveries import point_totals, rejected_files
from terrafold.sources import las
from terrafold.sources.manifest import write_report


def count_delivery(
    spark: SparkSession, input_folder: str, rejects_folder: str | None = None
) -> DataFrame:
    """Return one row of num_points, files_read and files_rejected, computed from the file headers in a folder.

    If `rejects_folder` is given, write the rejected files and their rejection reasons to a report there.
    """
    headers = las.read_headers(spark, input_folder)
    if rejects_folder:
        write_report(rejected_files(headers), rejects_folder)
    return headers.agg(*point_totals())
