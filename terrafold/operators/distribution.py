"""Compute histograms and quantile breaks over the data cells of each layer and zoom level."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, floor, least, lit, size, when

from terrafold.functions import grid
from terrafold.functions.grid import LEVEL_KEYS, LEVEL_TILE_KEYS
from terrafold.functions.scalars import explode_range
from terrafold.operators.ranks import compute_quantiles
from terrafold.operators.skew import broadcast_if_small
from terrafold.session import materialize, materialize_and_count
from terrafold.tasks import Output, Record, Rows, map_groups, map_rows

BUCKETS = 20
SKETCH_SIZE = 256
_MERGE_BITS = 6
SKETCH_SCHEMA = "values array<double>, counts array<long>"


def value_counts(tiles: DataFrame, max_per_tile: int | None = None) -> DataFrame:
    """Count the occurrences of each value per tile, returning layer_name, zoom, value and weight.

    With `max_per_tile`, a tile keeps only that many evenly spaced order statistics, each weighted by the number
    of cells since the previous one. This bounds the rank error to 1 / max_per_tile of the cell count.
    """

    def count_tile_values(tile: Record) -> Output:
        values, counts = _count_finite_values(tile.cells)
        if max_per_tile and len(values) > max_per_tile:
            cum_counts = np.cumsum(counts)
            sample_idx = np.unique(
                np.searchsorted(
                    cum_counts * max_per_tile,
                    np.arange(1, max_per_tile + 1) * cum_counts[-1],
                )
            )
            values = values[sample_idx]
            counts = np.diff(cum_counts[sample_idx], prepend=0)
        yield {"value": values, "weight": counts}

    return map_rows(
        tiles.select(*LEVEL_KEYS, "cells"),
        count_tile_values,
        "value double, weight long",
        keep=LEVEL_KEYS,
    )


def compute_quantile_breaks(
    tiles: DataFrame, num_breaks: int = BUCKETS, rank_error: float = 0.0
) -> DataFrame:
    """Return break_no, break_value, cells_at_or_below and data_cells. Results are exact unless `rank_error` is set."""
    tile_counts = value_counts(tiles, math.ceil(1 / rank_error) if rank_error else None)
    counts = materialize(
        tile_counts.groupBy(*LEVEL_KEYS, "value").agg(F.sum("weight").alias("weight"))
    )
    return compute_quantiles(
        counts, LEVEL_KEYS, range(1, num_breaks + 1), num_breaks
    ).withColumnsRenamed(
        {
            "step": "break_no",
            "value": "break_value",
            "at_or_below": "cells_at_or_below",
            "total": "data_cells",
        }
    )


def compute_equal_width_histogram(
    tiles: DataFrame, num_bins: int = BUCKETS
) -> DataFrame:
    """Return exact counts in `num_bins` equal-width bins from each level's minimum to maximum, including empty bins."""
    value = col("value")
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")
    counts = value_counts(tiles)
    min_max = counts.groupBy(*LEVEL_KEYS).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    ranges, level_count = materialize_and_count(min_max)
    clamped_bin = least(
        1 + floor(num_bins * (value - low) / (high - low)), lit(num_bins)
    )
    binned_counts = counts.join(
        broadcast_if_small(ranges, level_count), LEVEL_KEYS
    ).select(
        *ranges.columns,
        when(value == high, num_bins)
        .otherwise(clamped_bin)
        .cast("int")
        .alias("bin_no"),
        "weight",
    )
    empty_bins = ranges.select(
        "*", explode_range(1, num_bins).alias("bin_no"), lit(0).alias("weight")
    )
    level_window = Window.partitionBy(*LEVEL_KEYS)
    return (
        binned_counts.unionByName(empty_bins)
        .groupBy(*ranges.columns, bin_no)
        .agg(F.sum("weight").alias("cells"))
        .select(
            *LEVEL_KEYS,
            bin_no,
            (low + (bin_no - 1) * (high - low) / num_bins).alias("lower_edge"),
            "cells",
            (
                F.sum("cells").over(level_window.orderBy(bin_no))
                / F.sum("cells").over(level_window)
            ).alias("cumulative_share"),
        )
    )


def build_sketch(cells: np.ndarray) -> dict[str, np.ndarray]:
    """Summarise the distribution of a tile's data cells as at most `SKETCH_SIZE` values with their counts."""
    return _compress_histogram(*_count_finite_values(cells), SKETCH_SIZE)


def compute_adaptive_histogram(
    tiles: DataFrame, num_buckets: int = BUCKETS
) -> DataFrame:
    """Build sketches for tiles that have none stored, and combine them with `merge_sketches`."""
    tile_cells = tiles.select(*LEVEL_TILE_KEYS, "cells")
    return merge_sketches(
        map_rows(
            tile_cells,
            lambda tile: [build_sketch(tile.cells)],
            SKETCH_SCHEMA,
            LEVEL_TILE_KEYS,
        ),
        num_buckets,
    )


def merge_sketches(sketches: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Return one row per level with data: `buckets`, at most `SKETCH_SIZE` (value, count) pairs by ascending value.

    Sketches are tree-aggregated up the tile grid, 64 by 64 tiles at a time. The tree is independent of layer size.
    """

    def merge_group(max_size: int, _: Record, group: Rows) -> Output:
        values, value_idx = np.unique(group["values"], return_inverse=True)
        counts = np.zeros(len(values), np.int64)
        np.add.at(counts, value_idx, group["counts"])
        yield _compress_histogram(values, counts, max_size)

    sketches = sketches.where(size("counts") > 0)
    for _ in range(grid.BASE_ZOOM // _MERGE_BITS - 1):
        blocks = sketches.withColumns(grid.ancestor_tile(_MERGE_BITS))
        sketches = map_groups(
            blocks,
            LEVEL_TILE_KEYS,
            partial(merge_group, SKETCH_SIZE),
            SKETCH_SCHEMA,
            LEVEL_TILE_KEYS,
            light=True,
        )
    merged = map_groups(
        sketches,
        LEVEL_KEYS,
        partial(merge_group, num_buckets),
        SKETCH_SCHEMA,
        LEVEL_KEYS,
        light=True,
    )
    pairs = arrays_zip(col("values").alias("value"), col("counts").alias("count"))
    return merged.select(*LEVEL_KEYS, pairs.alias("buckets"))


def _count_finite_values(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(cells[np.isfinite(cells)], return_counts=True)


def _compress_histogram(
    values: np.ndarray, counts: np.ndarray, max_size: int
) -> dict[str, np.ndarray]:
    """Merge sorted distinct values into exactly `max_size` buckets of similar weight, if there are more than that.

    Values are bucketed by their midpoint rank, so a very frequent value gets its own bucket and stays exact.
    """
    if len(values) <= max_size:
        return {"values": values, "counts": counts}
    cum_counts = np.cumsum(counts)
    starts = np.unique(
        np.floor((cum_counts - counts / 2) * (max_size / cum_counts[-1])),
        return_index=True,
    )[1]
    while len(starts) < max_size:
        lengths = np.diff(starts, append=len(values))
        splittable = np.flatnonzero(lengths > 1)
        by_weight_desc = splittable[
            np.argsort(-np.add.reduceat(counts, starts)[splittable], kind="stable")
        ]
        starts = np.union1d(
            starts, (starts + lengths // 2)[by_weight_desc[: max_size - len(starts)]]
        )
    totals = np.add.reduceat(counts, starts)
    lengths = np.diff(starts, append=len(values))
    means = np.add.reduceat(values * (counts / np.repeat(totals, lengths)), starts)
    return {
        "values": np.clip(means, values[starts], values[starts + lengths - 1]),
        "counts": totals,
    }
