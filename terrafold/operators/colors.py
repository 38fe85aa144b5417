"""Classify and colour tiles. A layer's zoom-0 histogram determines its class breaks at every zoom level."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    contains,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from terrafold.functions.attributes import histogram_buckets
from terrafold.functions.grid import TILE_SIZE
from terrafold.functions.scalars import explode_range
from terrafold.kernels import png
from terrafold.operators.distribution import BUCKETS
from terrafold.operators.skew import broadcast_if_small
from terrafold.tasks import Output, Record, map_rows

_MAX_BROADCAST_LAYERS = 50_000


def ramp_name(layer_name: Column | str = "layer_name") -> Column:
    """Return the layer's colour ramp name: inferno for viewsheds, viridis otherwise."""
    return when(contains(layer_name, lit("viewshed")), "inferno").otherwise("viridis")


def get_layer_histograms(attributes: DataFrame) -> DataFrame:
    """Return layer_name and sorted buckets for each layer with a valid zoom-0 histogram."""
    histograms = attributes.where(
        (col("attr_name") == "histogram") & (col("zoom") == 0)
    )
    return histograms.select(
        "layer_name", histogram_buckets(col("attr_json")).alias("buckets")
    ).dropna()


def layers_without_histogram(attributes: DataFrame) -> DataFrame:
    """Return the names of layers that have no valid zoom-0 histogram and so cannot be coloured."""
    return attributes.select("layer_name").subtract(
        get_layer_histograms(attributes).select("layer_name")
    )


def compute_class_breaks(
    attributes: DataFrame, num_classes: int = BUCKETS
) -> DataFrame:
    """Compute quantile class breaks as layer_name, class_no and break_value.

    The break for class k is the value of the first bucket whose cumulative fraction reaches k / num_classes.
    """
    layer_window = Window.partitionBy("layer_name")
    count = col("bucket.count").cast("decimal(20, 0)")
    buckets = get_layer_histograms(attributes).select(
        "layer_name", posexplode("buckets").alias("place", "bucket")
    )
    cumulative = F.sum(count).over(layer_window.orderBy("place"))
    total = F.sum(count).over(layer_window)
    class_ranges = buckets.select(
        "layer_name",
        col("bucket.value").alias("break_value"),
        call_function("div", (cumulative - count) * num_classes, total)
        .cast("int")
        .alias("before"),
        call_function("div", cumulative * num_classes, total)
        .cast("int")
        .alias("after"),
    )
    class_no = explode_range(col("before") + 1, col("after"))
    return class_ranges.select("layer_name", class_no.alias("class_no"), "break_value")


def build_color_maps(attributes: DataFrame, ramps: DataFrame) -> DataFrame:
    """Return each layer's class breaks with its ramp_name and the rgba colour of each class."""
    breaks = compute_class_breaks(attributes).withColumn("ramp_name", ramp_name())
    return breaks.join(ramps, ["ramp_name", "class_no"]).select(*breaks.columns, "rgba")


def classify(tiles: DataFrame, breaks: DataFrame) -> DataFrame:
    """Replace `cells` with `classes`, dropping tiles whose layer has no breaks. Nodata gets class 0."""

    def classify_tile(tile: Record) -> Output:
        yield {"classes": _classify_cells(tile)}

    return map_rows(
        _with_legend(tiles, breaks, "break_value"),
        classify_tile,
        "classes array<int>",
        keep=_keys(tiles),
    )


def render(tiles: DataFrame, color_maps: DataFrame) -> DataFrame:
    """Render tiles as PNGs, replacing `cells` with content, opaque_pixels and rgba_sum. Nodata is transparent."""

    def render_tile(tile: Record) -> Output:
        classes = _classify_cells(tile)
        palette = np.r_[0, tile.rgba]
        yield {
            "content": png.encode(classes.reshape(TILE_SIZE, TILE_SIZE), palette),
            "opaque_pixels": np.count_nonzero(classes),
            "rgba_sum": palette[classes].sum(),
        }

    schema = "opaque_pixels long, rgba_sum long, content binary"
    return map_rows(
        _with_legend(tiles, color_maps, "break_value", "rgba"),
        render_tile,
        schema,
        keep=_keys(tiles),
    )


def _keys(tiles: DataFrame) -> list[str]:
    return [name for name in tiles.columns if name != "cells"]


def _with_legend(tiles: DataFrame, classes: DataFrame, *col_names: str) -> DataFrame:
    """Join each tile to the given columns of its layer's classes, collected into arrays ordered by class_no."""
    entries = sort_array(collect_list(struct("class_no", *col_names)))
    legends = classes.groupBy("layer_name").agg(
        *(entries[name].alias(name) for name in col_names)
    )
    return tiles.join(
        broadcast_if_small(legends, max_rows=_MAX_BROADCAST_LAYERS), "layer_name"
    )


def _classify_cells(tile: Record) -> np.ndarray:
    """Assign each cell the first class whose break is >= its value. Values above all breaks get the last class."""
    return np.where(
        np.isfinite(tile.cells),
        np.searchsorted(tile.break_value[:-1], tile.cells) + 1,
        0,
    )
