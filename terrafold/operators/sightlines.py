"""Exact visibility analysis: line of sight at any distance, and full-range viewsheds for many observers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, posexplode, shiftright

from terrafold.functions import grid
from terrafold.functions.grid import (
    AXIS_CELLS,
    BASE_ZOOM,
    CELL_KEYS,
    TILE_KEYS,
    TILE_BITS,
    TILE_BYTES,
    TILE_SIZE,
)
from terrafold.functions.scalars import explode_range, finite_or_null
from terrafold.kernels import sight
from terrafold.kernels.arrays import expand_ranges, non_finite_to_nan
from terrafold.operators import squares
from terrafold.operators.boxes import crop_to_tiles
from terrafold.operators.skew import SkewedKeys
from terrafold.operators.squares import SQUARE_KEYS
from terrafold.operators.tiles import (
    PaddedTile,
    explode_halo_pieces,
    filter_by_tiles,
    read_spans,
    expand_to_neighbours,
)
from terrafold.session import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    task_count,
)
from terrafold.tasks import Output, Record, Rows, map_cogroups, spread

CELL_WIDTH = grid.cell_width(BASE_ZOOM)
OBSERVER_COLUMNS = ["eye_col", "eye_row", "eye_z"]
MAX_WINDOW_RADIUS = 768
LINES_PER_TASK = 10_000
CELLS_PER_OBSERVER_GROUP = 4_000_000
_LINES_PER_CHUNK = 512
# Blocks are 2x2 tiles. Larger blocks would share more terrain, but each task holds a group's terrain in memory.
_BLOCK_BITS = TILE_BITS + 1
_OBSERVER_GROUP_KEYS = ["party_col", "party_row", "share"]
_MASK_COLUMNS = ["targets", "visible", "doubtful"]
_VIEWSHED_SCHEMA = (
    "square_col long, square_row long, targets long, visible long, doubtful long"
)
_HEIGHTS_SCHEMA = "hidden_z array<double>, seen_at_z array<double>"


def horizontal_distance() -> Column:
    """Return the distance in metres between the centres of cells (eye_col, eye_row) and (cell_col, cell_row)."""
    return expr(
        f"sqrt(pow(cell_col - eye_col, 2) + pow(cell_row - eye_row, 2)) * {CELL_WIDTH}D"
    )


def trace_sightlines(
    lines: DataFrame, tiles: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Trace distinct sightlines from (eye_col, eye_row, eye_z) to (cell_col, cell_row, z) over zoom-18 tiles.

    Adds `visible`, `doubtful` (a sample depends on nodata) and seen_at_z (the lowest visible altitude at the
    target). Each tile a line crosses computes the horizon for its own segment, and the maximum determines visibility.
    """
    keys = lines.columns
    lines = materialize(lines)
    segments = _split_lines_by_tile(lines.where(_steps() > 1))
    skewed_keys = SkewedKeys(segments, TILE_KEYS, lines_per_task)

    def compute_tile_horizons(
        key: Record, tile_lines: Rows, halo_pieces: Rows
    ) -> Output:
        tile = PaddedTile(key, halo_pieces, 1)
        if not (tile.exists and len(tile_lines)):
            return
        origin = np.array([tile_lines["eye_row"], tile_lines["eye_col"]])
        offset = np.array([tile_lines["cell_row"], tile_lines["cell_col"]]) - origin
        eye_z = tile_lines["eye_z"]
        origin -= np.array([[key.tile_row], [key.tile_col]]) * TILE_SIZE
        horizon = np.empty(len(tile_lines))
        sample_counts = np.empty(len(tile_lines), np.int64)
        is_steep = np.abs(offset[0]) > np.abs(offset[1])
        for mask, terrain, axis_order in (
            (is_steep, tile.values, 1),
            (~is_steep, tile.values.T, -1),
        ):
            for chunk in np.array_split(
                np.flatnonzero(mask), 1 + mask.sum() // _LINES_PER_CHUNK
            ):
                horizon[chunk], sample_counts[chunk] = sight.partial_horizons(
                    terrain[1:-1, 1:],
                    origin[::axis_order, chunk],
                    offset[::axis_order, chunk],
                    eye_z[chunk],
                )
        yield {
            **{name: tile_lines[name] for name in keys},
            "horizon": horizon,
            "samples": sample_counts,
        }

    required_tiles = filter_by_tiles(
        tiles, expand_to_neighbours(segments.select(*TILE_KEYS).distinct())
    )
    salted_segments = skewed_keys.deal(segments, keys)
    terrain = skewed_keys.replicate(explode_halo_pieces(required_tiles, 1))
    tile_horizons = map_cogroups(
        salted_segments,
        terrain,
        [*TILE_KEYS, "share"],
        compute_tile_horizons,
        "horizon double, samples long",
        keep=keys,
    )
    default_horizons = lines.withColumns({"horizon": lit(-np.inf), "samples": lit(0)})
    line_horizons = (
        tile_horizons.unionByName(default_horizons)
        .groupBy(*keys)
        .agg(F.max("horizon"), F.sum("samples"))
    )
    horizon = F.col("horizon")
    steps = greatest(_steps(), lit(1))
    return line_horizons.toDF(*keys, "horizon", "samples").select(
        *keys,
        ((F.col("z") - F.col("eye_z")) / steps >= horizon).alias("visible"),
        (F.col("samples") < steps - 1).alias("doubtful"),
        (F.col("eye_z") + steps * horizon).alias("seen_at_z"),
    )


def views(
    observers: DataFrame,
    tiles: DataFrame,
    heights: bool = False,
    max_reach: int = MAX_WINDOW_RADIUS,
    united: bool = False,
) -> DataFrame:
    """Compute each observer's viewshed over the data cells in range, as viewer_id and `squares` bitmasks.

    `observers` must have viewer_id, eye_col, eye_row, eye_z and range_m. The masks are `targets`, `visible` and
    `doubtful`, as defined in `trace_sightlines`. If `heights` is set, the hidden_z and seen_at_z arrays describe
    the hidden targets in bit order.

    Each viewshed is computed on a terrain window extending at most `max_reach` cells from the observer. Targets
    beyond it use `trace_sightlines`, so a square on the window's edge may appear in two rows with different targets.

    Observers in the same block of tiles form a group, which loads the terrain once for all their windows. Skewed
    blocks are split into groups whose windows total about `CELLS_PER_OBSERVER_GROUP` cells. If `united` is set, each
    group returns one merged viewshed with no viewer_id, taking the union of each mask and the minimum seen_at_z.
    """

    def compute_observer_viewsheds(_: Record, group: Rows, spans: Rows) -> Output:
        group_window = _TerrainWindow.around(group, spans)
        for observer in group:
            window = group_window.part(group_window.window_of(observer))
            yield {
                "viewer_id": observer.viewer_id,
                **window.view(
                    *_compute_window_viewshed(observer, window.terrain), heights
                ),
            }

    def compute_merged_viewshed(_: Record, group: Rows, spans: Rows) -> Output:
        group_window = _TerrainWindow.around(group, spans)
        merged_masks = {
            name: np.zeros(group_window.terrain.shape, bool) for name in _MASK_COLUMNS
        }
        min_seen_at_z = np.full(group_window.terrain.shape, np.nan)
        for observer in group:
            window = group_window.window_of(observer)
            masks, seen_at_z = _compute_window_viewshed(
                observer, group_window.terrain[window]
            )
            np.fmin(
                min_seen_at_z[window],
                seen_at_z,
                out=min_seen_at_z[window],
                where=masks["targets"],
            )
            for name in _MASK_COLUMNS:
                merged_masks[name][window] |= masks[name]
        yield group_window.view(merged_masks, min_seen_at_z, heights)

    keys = ["viewer_id", *OBSERVER_COLUMNS, "range_m"]
    observers, long_range_count = materialize_and_count(
        observers.select(*keys, radius_in_cells()), f"reach > {max_reach}"
    )
    groups = _with_observer_group(
        observers.where("reach > 0").withColumn("reach", least("reach", lit(max_reach)))
    )
    terrain, size_bytes = _gather_terrain_windows(
        groups, tiles, shared_by=_OBSERVER_GROUP_KEYS
    )
    schema = f"viewer_id {dict(observers.dtypes)['viewer_id']}, {_VIEWSHED_SCHEMA}"
    schema = f"{schema}, {_HEIGHTS_SCHEMA}" if heights else schema
    viewshed_fn = compute_merged_viewshed if united else compute_observer_viewsheds
    near_viewsheds = map_cogroups(
        groups.distinct(),
        terrain,
        _OBSERVER_GROUP_KEYS,
        viewshed_fn,
        schema,
        size=size_bytes,
    )
    if not long_range_count:
        return near_viewsheds
    return near_viewsheds.union(
        _compute_far_viewsheds(
            observers.where(f"reach > {max_reach}"), tiles, max_reach
        ).select(*near_viewsheds.columns)
    )


def radius_in_cells() -> Column:
    """Return the `reach` column: a radius in cells large enough to cover range_m."""
    return expr(f"floor(least(range_m / {CELL_WIDTH}D, {AXIS_CELLS})) + 1 AS reach")


def with_bounding_box(observers: DataFrame, reach: Column) -> DataFrame:
    """Add a bounding box extending `reach` cells in each direction from each observer."""
    col, row = F.col("eye_col"), F.col("eye_row")
    return observers.withColumns(
        {
            "first_col": col - reach,
            "first_row": row - reach,
            "last_col": col + reach,
            "last_row": row + reach,
        }
    )


@dataclass
class _TerrainWindow:
    """A square `terrain` raster with its origin at (`top`, `left`) and NaN for nodata."""

    top: int
    left: int
    terrain: np.ndarray

    @classmethod
    def around(cls, group: Rows, spans: Rows) -> _TerrainWindow:
        """Build a square raster covering every observer's window in the group, populated from cell spans."""
        positions = np.array([group["eye_row"], group["eye_col"]])
        reach = group["reach"]
        top_left = (positions - reach).min(axis=1)
        bottom_right = (positions + reach).max(axis=1)
        window = cls(
            *top_left, np.full((max(bottom_right - top_left) + 1,) * 2, np.nan)
        )
        span_indices, cols = expand_ranges(
            spans["first_col"] - window.left, spans["last_col"] - window.left
        )
        window.terrain[(spans["cell_row"] - window.top)[span_indices], cols] = (
            non_finite_to_nan(spans["values"])
        )
        return window

    def window_of(self, observer: Record) -> tuple[slice, slice]:
        """Return the row and column slices of the terrain within an observer's `reach`."""
        row = observer.eye_row - self.top
        col = observer.eye_col - self.left
        reach = observer.reach
        return np.s_[row - reach : row + reach + 1, col - reach : col + reach + 1]

    def part(self, window: tuple[slice, slice]) -> _TerrainWindow:
        """Return the terrain cropped to the given row and column slices."""
        return _TerrainWindow(
            self.top + window[0].start,
            self.left + window[1].start,
            self.terrain[window],
        )

    def view(
        self, masks: dict[str, np.ndarray], seen_at_z: np.ndarray, heights: bool
    ) -> dict:
        """Encode this window's per-cell visibility results as the output columns of `views`."""
        window_squares = squares.WindowSquares(self.top, self.left, masks["targets"])
        columns = window_squares.keys | {
            name: window_squares.masks(mask) for name, mask in masks.items()
        }
        if heights and masks["targets"].any():
            hidden = window_squares.cut(masks["targets"] & ~masks["visible"])
            split_indices = np.cumsum(hidden.sum(axis=1))[:-1]
            for name, values in (("hidden_z", self.terrain), ("seen_at_z", seen_at_z)):
                columns[name] = np.split(
                    window_squares.cut(values)[hidden], split_indices
                )
        return columns


def _compute_window_viewshed(
    observer: Record, terrain: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the visibility masks and the lowest visible altitude for each cell in an observer's terrain window."""
    if not np.isfinite(observer.range_m):
        raise ValueError(f"viewer {observer.viewer_id} has no finite range")
    row_offsets, col_offsets = np.ogrid[
        -observer.reach : observer.reach + 1, -observer.reach : observer.reach + 1
    ]
    targets = (
        np.sqrt(row_offsets**2 + col_offsets**2) * CELL_WIDTH <= observer.range_m
    ) & ~np.isnan(terrain)
    horizon, crosses_nodata = sight.horizons(terrain - observer.eye_z, targets)
    steps = np.maximum(np.abs(row_offsets), np.abs(col_offsets)).clip(1)
    visible = targets & ((terrain - observer.eye_z) / steps >= horizon)
    return (
        dict(zip(_MASK_COLUMNS, (targets, visible, targets & crosses_nodata))),
        observer.eye_z + steps * horizon,
    )


def _with_observer_group(observers: DataFrame) -> DataFrame:
    """Add each observer's block coordinates and a salt column, `share`, that splits skewed blocks."""
    block_columns = {
        f"party_{axis}": shiftright(f"eye_{axis}", _BLOCK_BITS)
        for axis in ("col", "row")
    }
    with_blocks = observers.withColumns(block_columns)
    skewed_keys = SkewedKeys(
        with_blocks,
        list(block_columns),
        CELLS_PER_OBSERVER_GROUP,
        weight="pow(2 * reach + 1, 2)",
    )
    return skewed_keys.deal(with_blocks, ["viewer_id", *OBSERVER_COLUMNS])


def _compute_far_viewsheds(
    observers: DataFrame, tiles: DataFrame, min_steps: int
) -> DataFrame:
    """Compute viewsheds for targets more than `min_steps` cells away by tracing one sightline per target."""
    spans, _ = _gather_terrain_windows(observers, tiles)
    targets = (
        spans.select("*", posexplode("values").alias("place", "z"))
        .withColumns(
            {
                "cell_col": F.col("first_col") + F.col("place"),
                "z": finite_or_null(F.col("z")),
            }
        )
        .where(
            F.col("z").isNotNull()
            & (_steps() > min_steps)
            & (horizontal_distance() <= F.col("range_m"))
        )
    )
    traced_lines = squares.with_square(
        trace_sightlines(
            targets.select("viewer_id", *OBSERVER_COLUMNS, *CELL_KEYS, "z"), tiles
        )
    )
    hidden_sql = (
        "sort_array(collect_list(if(visible, NULL, struct(bit, z, seen_at_z))))"
    )
    return traced_lines.groupBy("viewer_id", *SQUARE_KEYS).agg(
        expr(squares.mask_sql("true")).alias("targets"),
        expr(squares.mask_sql("visible")).alias("visible"),
        expr(squares.mask_sql("doubtful")).alias("doubtful"),
        expr(f"{hidden_sql}.z").alias("hidden_z"),
        expr(f"{hidden_sql}.seen_at_z").alias("seen_at_z"),
    )


def _gather_terrain_windows(
    observers: DataFrame, tiles: DataFrame, shared_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return the cell spans within `reach` of each observer and the total size of those windows in bytes.

    If `shared_by` is given, observers with the same values in those columns share one set of spans.
    """
    crops, stats = materialize_and_measure(
        crop_to_tiles(with_bounding_box(observers, F.col("reach")), tiles),
        tiles="approx_count_distinct(xxhash64(tile_col, tile_row))",
        cells="coalesce(sum((last_col - first_col + 1) * (last_row - first_row + 1)), 0)",
    )
    size_bytes = 8 * stats["cells"]
    exploded_rows = explode_range(F.col("first_row"), F.col("last_row"))
    if shared_by:
        spans = _merge_group_spans(
            spread(crops, shared_by, size_bytes).withColumn("cell_row", exploded_rows),
            shared_by,
        )
    else:
        spans = crops.withColumn("cell_row", exploded_rows)
    spans = spans.repartition(
        task_count(tiles.sparkSession, stats["tiles"] * TILE_BYTES),
        "tile_col",
        "cell_row",
    )
    terrain = read_spans(spans, filter_by_tiles(tiles, crops.select(*TILE_KEYS)))
    return (
        terrain.select(
            *(shared_by or observers.columns),
            "cell_row",
            "first_col",
            "last_col",
            "values",
        ),
        size_bytes,
    )


def _merge_group_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge spans into one per group, tile and cell row, covering the cells in range of any of the group's observers.

    A sightline never samples a cell farther from the observer than its target, so window corners can be skipped.
    """
    half_width = expr(
        f"floor(sqrt(pow(range_m / {CELL_WIDTH}D + 1, 2) - pow(cell_row - eye_row, 2)))"
    )
    half_width = least(half_width, "reach")
    first_col = greatest("first_col", F.col("eye_col") - half_width)
    last_col = least("last_col", F.col("eye_col") + half_width)
    grouped_spans = spans.where(first_col <= last_col).groupBy(
        *keys, "tile_col", "cell_row"
    )
    return grouped_spans.agg(
        F.min(first_col).alias("first_col"), F.max(last_col).alias("last_col")
    )


def _steps() -> Column:
    return expr("greatest(abs(cell_col - eye_col), abs(cell_row - eye_row))")


def _split_lines_by_tile(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per tile that contains any of its samples.

    A line runs from `start` to `stop` on its major axis and moves by `drift` from `side` on its minor axis. `band`
    and `lane` are the tile indices on the major and minor axes; a line crosses one or two lanes in each band.
    """

    def minor_tile_sql(position: str) -> str:
        return f"shiftright(side + floor(abs({position} - start) * drift / abs(stop - start)), {TILE_BITS})"

    oriented_lines = lines.selectExpr(
        "*", "abs(cell_row - eye_row) > abs(cell_col - eye_col) AS steep"
    ).selectExpr(
        "*",
        "if(steep, eye_row, eye_col) AS start",
        "if(steep, cell_row, cell_col) AS stop",
        "if(steep, eye_col, eye_row) AS side",
        "if(steep, cell_col - eye_col, cell_row - eye_row) AS drift",
    )
    entry_sql = f"greatest(low, band * {TILE_SIZE})"
    exit_sql = f"least(high, (band + 1) * {TILE_SIZE} - 1)"
    return (
        oriented_lines.selectExpr(
            "*", "least(start, stop) + 1 AS low", "greatest(start, stop) - 1 AS high"
        )
        .selectExpr(
            "*",
            f"explode(sequence(shiftright(low, {TILE_BITS}), shiftright(high, {TILE_BITS}))) AS band",
        )
        .selectExpr(
            "*",
            f"explode(sequence({minor_tile_sql(entry_sql)}, {minor_tile_sql(exit_sql)})) AS lane",
        )
        .selectExpr(
            *lines.columns,
            "if(steep, lane, band) AS tile_col",
            "if(steep, band, lane) AS tile_row",
        )
    )
