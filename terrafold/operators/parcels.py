"""Spatial joins of parcel polygons with points and layers. Containment follows the even-odd rule.

Each polygon is split by the existing tiles it overlaps, and each part keeps only the edges in its y range.
This distributes a large polygon across many tasks and tests each point against only a few edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
)

from terrafold.functions import geometry, grid
from terrafold.functions.grid import BASE_ZOOM, TILE_KEYS
from terrafold.functions.scalars import explode_range, is_finite, named, normalize_label
from terrafold.operators.boxes import BOX_COLUMNS, crop_to_tiles
from terrafold.operators.ranks import compute_quantiles
from terrafold.operators.skew import SkewedKeys, force_sort_merge_join
from terrafold.operators.tiles import filter_by_tiles, read_spans
from terrafold.session import materialize, task_count

POINTS_PER_SALT_BUCKET = 50_000
# Points are joined to parcel edges on bands that are one tile wide and 16 cells tall.
_BAND_BITS = 4
_BAND_KEYS = ["tile_col", "band"]


def _validation_error() -> Column:
    return geometry.shape_invalid_reason(col("ring"), min_vertices=3)


def invalid(parcels: DataFrame) -> DataFrame:
    """Return parcel_id and reason for each parcel with an invalid ring."""
    return parcels.select("parcel_id", _validation_error().alias("reason")).dropna()


def clip_points(
    points: DataFrame,
    parcels: DataFrame,
    points_per_salt_bucket: int = POINTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join usable points to the valid parcels that contain them, returning one row per point_id and parcel_id."""
    cell = grid.point_to_cell(BASE_ZOOM)
    band = col("band")
    keyed_points = points.withColumns(
        {**grid.cell_to_tile(**cell), "band": shiftright(cell["cell_row"], _BAND_BITS)}
    )
    bands = (
        _split_polygons_by_tile(
            parcels, keyed_points.select(*TILE_KEYS).distinct(), centres_only=False
        )
        .withColumn(
            "band",
            explode_range(
                shiftright("first_row", _BAND_BITS), shiftright("last_row", _BAND_BITS)
            ),
        )
        .withColumn(
            "edges",
            _edges_in_rows(
                shiftleft(band, _BAND_BITS), shiftleft(band + 1, _BAND_BITS) - 1
            ),
        )
        .select("parcel_id", *_BAND_KEYS, "first_col", "last_col", "edges")
    )
    # Including the join keys in the grouping lets Spark count each point's crossings without another shuffle.
    return (
        SkewedKeys(keyed_points, _BAND_KEYS, points_per_salt_bucket)
        .join(keyed_points.dropDuplicates(["point_id"]), bands, by=["point_id"])
        .where(cell["cell_col"].between(col("first_col"), col("last_col")))
        .select("*", inline("edges"))
        .where(geometry.crossing_x(col("y")) <= col("x"))
        .groupBy(*_BAND_KEYS, "share", "parcel_id", *points.columns)
        .count()
        .where("count % 2 = 1")
        .select("parcel_id", *points.columns)
    )


def compute_elevation_statistics(parcels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return land_use, valid and the count, min, mean, median and max of the data cells centred in each parcel."""
    polygon_parts = _split_polygons_by_tile(parcels, tiles, centres_only=True)
    interior_spans = read_spans(
        _compute_interior_spans(polygon_parts),
        filter_by_tiles(tiles, polygon_parts.select(*TILE_KEYS)),
    )
    cells = interior_spans.select("parcel_id", explode("values").alias("value")).where(
        is_finite(col("value"))
    )
    counts = materialize(
        cells.groupBy("parcel_id", "value").agg(count("*").alias("weight"))
    )
    summaries = counts.groupBy("parcel_id").agg(
        F.min("value").alias("min_z"),
        (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean_z"),
        F.max("value").alias("max_z"),
    )
    medians = compute_quantiles(counts, ["parcel_id"], [1], parts=2)
    return (
        parcels.select(
            "parcel_id",
            normalize_label("land_use").alias("land_use"),
            _validation_error().isNull().alias("valid"),
        )
        .join(force_sort_merge_join(summaries), "parcel_id", "left")
        .join(force_sort_merge_join(medians), "parcel_id", "left")
        .withColumns(
            {"data_cells": coalesce("total", lit(0)), "median_z": col("value")}
        )
        .select(
            "parcel_id",
            "land_use",
            "valid",
            "data_cells",
            "min_z",
            "mean_z",
            "median_z",
            "max_z",
        )
    )


def read_windows(parcels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Read the cells centred in each valid parcel's bounding box, as one window (origin, size, cells) per stored tile."""
    boxes = _filter_valid(parcels).select(
        "parcel_id",
        *named(geometry.cell_bounding_box(col("ring"), BASE_ZOOM, centres_only=True)),
    )
    cropped_boxes = materialize(crop_to_tiles(boxes, tiles))
    spans = cropped_boxes.withColumn(
        "cell_row", explode_range(col("first_row"), col("last_row"))
    )
    rows = read_spans(spans, filter_by_tiles(tiles, cropped_boxes.select(*TILE_KEYS)))
    cells = flatten(sort_array(collect_list(struct("cell_row", "values")))["values"])
    size_exprs = (
        "int(last_col - first_col + 1) AS n_cols",
        "int(last_row - first_row + 1) AS n_rows",
    )
    windows = rows.groupBy("parcel_id", *TILE_KEYS, *BOX_COLUMNS).agg(
        cells.alias("cells")
    )
    return windows.selectExpr(
        "parcel_id", *TILE_KEYS, "first_col", "first_row", *size_exprs, "cells"
    )


def _filter_valid(parcels: DataFrame) -> DataFrame:
    return parcels.where(_validation_error().isNull())


def _edges_in_rows(first_row: Column, last_row: Column) -> Column:
    south = grid.centre_y(last_row + 1, BASE_ZOOM)
    north = grid.centre_y(first_row - 1, BASE_ZOOM)
    return geometry.filter_edges_by_y_range("edges", south, north)


def _compute_interior_spans(polygon_parts: DataFrame) -> DataFrame:
    """Return the scanline spans (first_col to last_col of a cell_row) whose cell centres are inside the polygons."""
    north, south = (
        floor(grid.row_position(bound_func("y0", "y1"), BASE_ZOOM))
        for bound_func in (greatest, least)
    )
    x = geometry.crossing_x(grid.centre_y(col("cell_row"), BASE_ZOOM))
    col_after_crossing = ceil(grid.col_position(x, BASE_ZOOM) - 0.5)
    return (
        polygon_parts.select("*", inline("edges"))
        .withColumn(
            "cell_row",
            explode_range(greatest("first_row", north), least("last_row", south)),
        )
        .groupBy("parcel_id", "tile_col", "cell_row", "first_col", "last_col")
        .agg(sort_array(collect_list(col_after_crossing)).alias("flips"))
        .withColumn("pair", explode_range(0, size("flips") - 2, step=2))
        .selectExpr(
            "parcel_id",
            "tile_col",
            "cell_row",
            "greatest(first_col, flips[pair]) AS first_col",
            "least(last_col, flips[pair + 1] - 1) AS last_col",
        )
        .where("first_col <= last_col")
    )


def _split_polygons_by_tile(
    parcels: DataFrame, tiles: DataFrame, centres_only: bool
) -> DataFrame:
    """Crop each valid parcel's bounding box to every tile it overlaps, keeping the edges in that row range."""
    ring = col("ring")
    bbox = geometry.cell_bounding_box(ring, BASE_ZOOM, centres_only)
    polygons = _filter_valid(parcels).select(
        "parcel_id", geometry.edges(ring, closed=True).alias("edges"), *named(bbox)
    )
    parts = crop_to_tiles(polygons, tiles).repartition(
        task_count(parcels.sparkSession), "parcel_id", *TILE_KEYS
    )
    return materialize(
        parts.withColumn("edges", _edges_in_rows(col("first_row"), col("last_row")))
    )
