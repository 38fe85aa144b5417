"""Shared helpers for reading query inputs and resolving output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrafold.operators import points
from terrafold.session import new_scratch_path
from terrafold.sources import las
from terrafold.sources.catalog import Catalog
from terrafold.sources.tables import read_table


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points, including duplicates."""
    return points.filter_usable(read_table(spark, data_dir, "lidar_points"))


def read_distinct_points(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Read and deduplicate the valid points that match `condition`."""
    return points.deduplicate_usable(
        read_table(spark, data_dir, "lidar_points").where(condition)
    )


def unpack_delivery(
    spark: SparkSession, data_dir: str, table: str = "las_files"
) -> str:
    """Extract the files stored in `table`, byte for byte, to a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "delivery")
    las.unpack_archive(read_table(spark, data_dir, table), folder)
    return folder


def read_catalog_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tile and attribute tables of an exported catalog."""
    return read_table(spark, data_dir, "raster_tiles"), read_table(
        spark, data_dir, "layer_attributes"
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path for output `name` under `output_dir`, or a new scratch path if `output_dir` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def create_output_catalog(
    spark: SparkSession,
    output_dir: str | None,
    tiles: DataFrame | None = None,
    tile_count: int = 0,
) -> Catalog:
    """Create a query's `catalog` output and write `tiles` to it, if given.

    `tile_count` is the estimated number of tiles. Raises FileExistsError if the catalog already contains layers.
    """
    catalog = Catalog(spark, resolve_output_folder(spark, output_dir, "catalog"))
    if catalog.levels():
        raise FileExistsError(f"{catalog.folder} already holds layers")
    if tiles is not None:
        catalog.write(tiles, tile_count=tile_count)
    return catalog
