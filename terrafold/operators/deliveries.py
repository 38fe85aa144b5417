"""Audit a delivery of LAS files using the header rows from `sources.las`."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    percentile,
    sha2,
    shiftright,
    sort_array,
    when,
)

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, CELL_KEYS, TILE_KEYS, TILE_BITS
from terrafold.functions.scalars import named
from terrafold.operators.skew import broadcast_if_small, force_sort_merge_join
from terrafold.session import materialize
from terrafold.sources import las


def point_totals() -> list[Column]:
    """Return aggregate expressions over header rows: num_points, files_read and files_rejected."""
    return [
        coalesce(F.sum("num_points"), lit(0)).alias("num_points"),
        count_if(las.is_readable()).alias("files_read"),
        count_if(~las.is_readable()).alias("files_rejected"),
    ]


def rejected_files(headers: DataFrame, need_crs: bool = False) -> DataFrame:
    """Return path, size and reason for unreadable files and, if `need_crs` is set, for files without a CRS."""
    reason = when(~las.is_readable(), col("status")).when(
        lit(need_crs) & col("epsg").isNull(), "no_crs"
    )
    return headers.select("path", "size", reason.alias("reason")).where(
        col("reason").isNotNull()
    )


def flag_duplicate_files(
    headers: DataFrame, key: str, among: Column | str = "true"
) -> DataFrame:
    """Flag byte-identical files that match the `among` filter, setting copy_of on duplicates to their lowest `key`.

    Only files with the same size as another file are read, and large files are hashed in chunks.
    """
    candidates = headers.where(among)
    duplicate_sizes = candidates.groupBy("size").count().where(col("count") > 1)
    chunks = las.read_chunks(
        candidates.join(force_sort_merge_join(duplicate_sizes), "size", "left_semi")
    )
    chunk_digests = chunks.select(
        "path", concat_ws(":", "start", sha2("chunk", 256)).alias("digest")
    )
    combined_digest = sha2(array_join(sort_array(collect_list("digest")), ","), 256)
    file_digests = chunk_digests.groupBy("path").agg(combined_digest.alias("digest"))
    file_digests = materialize(
        file_digests.join(force_sort_merge_join(headers.select("path", key)), "path")
    )
    originals = file_digests.groupBy("digest").agg(F.min(key).alias("copy_of"))
    duplicates = file_digests.join(force_sort_merge_join(originals), "digest").where(
        col("copy_of") < col(key)
    )
    return headers.join(
        force_sort_merge_join(duplicates.select(key, "copy_of")), key, "left"
    )


def audit_bounding_boxes(headers: DataFrame, key: str) -> DataFrame:
    """Return each readable file's actual bounds and the number of points outside its declared bounding box."""
    readable = headers.where(las.is_readable())
    points = las.read_points(readable, keep=[key]).join(
        broadcast_if_small(readable.select(key, "box", "scales")), key
    )

    def is_out_of_bounds(axis: int, name: str) -> Column:
        tolerance = F.abs(col("scales")[axis]) / 2
        return (col(name) - col("box")[2 * axis] > tolerance) | (
            col("box")[2 * axis + 1] - col(name) > tolerance
        )

    bounds = [
        agg_fn(name).alias(f"{prefix}_{name}")
        for name in "xyz"
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    outside_count = count_if(
        reduce(or_, (is_out_of_bounds(axis, name) for axis, name in enumerate("xyz")))
    )
    file_stats = points.groupBy(key).agg(*bounds, outside_count.alias("points_outside"))
    return (
        readable.select(key, "num_points")
        .join(force_sort_merge_join(file_stats), key, "left")
        .fillna({"points_outside": 0})
        .withColumn("box_ok", col("points_outside") == 0)
    )


def compute_height_offsets(
    old_points: DataFrame, new_points: DataFrame, zoom: int
) -> DataFrame:
    """Compute the vertical offset (new minus old) between two sets of valid points, per zoom-18 tile.

    Compares the minimum z of the two sets in each cell they share at `zoom`, as the lowest points are the most likely
    to be ground. Returns shared_cells, median_offset_m and spread_m (the interquartile range). Points are aggregated
    per cell before the join, so dense cells cause no skew.
    """
    old_cells, new_cells = (
        points.groupBy(*named(grid.point_to_cell(zoom))).agg(F.min("z").alias(name))
        for points, name in ((old_points, "old_z"), (new_points, "new_z"))
    )
    tile_keys = (
        shiftright(cell_key, zoom + TILE_BITS - BASE_ZOOM).alias(name)
        for cell_key, name in zip(CELL_KEYS, TILE_KEYS)
    )
    quartiles = percentile(col("new_z") - col("old_z"), [0.25, 0.5, 0.75]).alias("q")
    tile_stats = (
        old_cells.join(force_sort_merge_join(new_cells), CELL_KEYS)
        .groupBy(*tile_keys)
        .agg(count("*").alias("shared_cells"), quartiles)
    )
    return tile_stats.selectExpr(
        *TILE_KEYS, "shared_cells", "q[1] AS median_offset_m", "q[2] - q[0] AS spread_m"
    )
