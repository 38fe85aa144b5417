"""Conversions between tiles and cells, and halo exchange between neighbouring tiles.

A *tiles* DataFrame has tile_col, tile_row and `cells`: 65,536 doubles in row-major order, with NaN for nodata.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, posexplode, shiftright, try_divide

from terrafold.functions import grid
from terrafold.functions.grid import TILE_KEYS, TILE_BITS, TILE_SIZE
from terrafold.functions.scalars import finite_or_null, is_finite, named
from terrafold.kernels.arrays import EIGHT_NEIGHBOURS, non_finite_to_nan, scatter
from terrafold.operators.skew import broadcast_if_small, force_sort_merge_join
from terrafold.session import materialize_and_measure
from terrafold.tasks import Output, Record, Rows, map_cogroups, map_groups, map_rows

CELLS_SCHEMA = "cells array<double>"
TILES_SCHEMA = f"tile_col long, tile_row long, {CELLS_SCHEMA}"
STATISTICS_SCHEMA = "data_cells long, min_z double, mean_z double, max_z double"
_REGION_BITS = 7
# Cell rows per band. A tile has 64 bands, so any subset of them fits in one 64-bit mask.
_BAND_LINES = TILE_SIZE // 64


def select_level(tiles: DataFrame, layer_name: str, zoom: int) -> DataFrame:
    """Select the tiles of a single layer and zoom level."""
    return tiles.where(
        (F.col("layer_name") == layer_name) & (F.col("zoom") == zoom)
    ).select(*TILE_KEYS, "cells")


def with_level(tiles: DataFrame, layer_name: str, zoom: int) -> DataFrame:
    """Add constant layer_name and zoom columns to the tiles."""
    return tiles.select(
        lit(layer_name).alias("layer_name"),
        lit(zoom).alias("zoom"),
        *TILE_KEYS,
        "cells",
    )


def filter_by_tiles(
    rows: DataFrame, target_tiles: DataFrame, add: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that match a row of `target_tiles`, whose columns must include tile_col and tile_row.

    The bounding box of the target tiles is pushed down to the scan, as are any partition columns among the join
    keys. A small key set is broadcast to avoid a shuffle. Columns of `target_tiles` listed in `add` are appended
    to the result instead of being joined on; they must have a single value per key.
    """
    bounds_exprs = {
        f"{agg}_{name}": f"coalesce({agg}({name}), 0)"
        for name in TILE_KEYS
        for agg in ("min", "max")
    }
    keys, metrics = materialize_and_measure(
        target_tiles.distinct(), keys="count(*)", **bounds_exprs
    )
    in_bbox = " AND ".join(
        f"{name} BETWEEN {metrics['min_' + name]} AND {metrics['max_' + name]}"
        for name in TILE_KEYS
    )
    join_keys = [name for name in target_tiles.columns if name not in add]
    how = "inner" if add else "left_semi"
    return rows.where(in_bbox).join(
        broadcast_if_small(keys.where(in_bbox), metrics["keys"]), join_keys, how
    )


def expand_to_neighbours(keys: DataFrame, reach: int = 1) -> DataFrame:
    """Return the distinct tile keys within `reach` tiles of any key in `keys`."""
    for name in TILE_KEYS:
        keys = keys.withColumn(
            name, F.expr(f"explode(sequence({name} - {reach}, {name} + {reach}))")
        )
    return keys.select(*TILE_KEYS).distinct()


def with_region(rows: DataFrame) -> DataFrame:
    """Add the `region` partition column. A region is 128 by 128 tiles, about 20 km wide at zoom 18."""
    return rows.withColumn(
        "region", grid.cell_id(*grid.ancestor_tile(_REGION_BITS).values())
    )


def with_tile_of_node(rows: DataFrame, node: str = "node") -> DataFrame:
    """Add the key of the tile containing the cell whose id is in column `node`."""
    return rows.withColumns(grid.cell_to_tile(**grid.unpack_cell_id(node)))


def statistics(cells: np.ndarray) -> dict:
    """Compute the `STATISTICS_SCHEMA` columns over the finite cells. If there are none, return only the count."""
    data = cells[np.isfinite(cells)]
    aggregations = (
        {"min_z": np.min, "mean_z": np.mean, "max_z": np.max} if len(data) else {}
    )
    return {
        "data_cells": len(data),
        **{name: func(data) for name, func in aggregations.items()},
    }


def summarize(tiles: DataFrame) -> DataFrame:
    """Replace the `cells` column with per-tile `statistics`."""
    passthrough_cols = [name for name in tiles.columns if name != "cells"]
    return map_rows(
        tiles,
        lambda tile: [statistics(tile.cells)],
        STATISTICS_SCHEMA,
        keep=passthrough_cols,
    )


def summarize_levels(summaries: DataFrame) -> DataFrame:
    """Aggregate per-tile `statistics` into tiles, data_cells and mean_value per layer_name and zoom."""
    mean = try_divide(F.sum(F.col("mean_z") * F.col("data_cells")), F.sum("data_cells"))
    agg_exprs = (
        count("*").alias("tiles"),
        F.sum("data_cells").alias("data_cells"),
        mean.alias("mean_value"),
    )
    return summaries.groupBy(*grid.LEVEL_KEYS).agg(*agg_exprs)


def to_cells(tiles: DataFrame, name: str) -> DataFrame:
    """Explode tiles into one row per data cell: cell_col, cell_row and the value in column `name`."""
    cells = tiles.select(*TILE_KEYS, posexplode("cells").alias("place", name))
    return cells.where(is_finite(F.col(name))).select(
        *named(grid.flat_index_to_cell()), name
    )


def with_cell_index(cells: DataFrame) -> DataFrame:
    """Add each cell's tile key and `place`, its flat index into that tile's array."""
    flat_index = F.expr(
        f"int(pmod(cell_row, {TILE_SIZE}) * {TILE_SIZE} + pmod(cell_col, {TILE_SIZE}))"
    )
    return cells.withColumns({**grid.cell_to_tile(), "place": flat_index})


def from_cells(cells: DataFrame, name: str) -> DataFrame:
    """Build tiles from column `name`. Expects at most one row per cell; missing cells become nodata."""

    def build_tile(_: Record, rows: Rows) -> Output:
        yield {"cells": scatter(rows["place"], rows[name])}

    return map_groups(
        with_cell_index(cells).select(*TILE_KEYS, "place", name),
        TILE_KEYS,
        build_tile,
        CELLS_SCHEMA,
        keep=TILE_KEYS,
    )


def strips(tiles: DataFrame, lines: str = "true") -> DataFrame:
    """Explode tiles into cell rows (tile_col, cell_row, `strip`), filtered by a SQL predicate on row index `line`.

    Joining on strips instead of tiles spreads a skewed tile over 256 join keys and keeps joined rows small.
    """
    return (
        tiles.selectExpr("*", f"explode(sequence(0, {TILE_SIZE - 1})) AS line")
        .where(lines)
        .selectExpr(
            "tile_col",
            f"tile_row * {TILE_SIZE} + line AS cell_row",
            f"slice(cells, line * {TILE_SIZE} + 1, {TILE_SIZE}) AS strip",
        )
    )


def sample(
    rows: DataFrame, tiles: DataFrame, name: str, lines: str = "true"
) -> DataFrame:
    """Add the raster value at each row's cell_col, cell_row as column `name` (null for nodata), and `has_tile`.

    The `lines` predicate can be used to prune `strips` that no row references.
    """
    keyed = rows.withColumn("tile_col", shiftright("cell_col", TILE_BITS))
    value = finite_or_null(
        F.expr(f"get(strip, CAST(pmod(cell_col, {TILE_SIZE}) AS INT))")
    )
    joined = keyed.join(
        force_sort_merge_join(strips(tiles, lines)), ["tile_col", "cell_row"], "left"
    )
    return joined.select(
        *rows.columns, value.alias(name), F.expr("strip IS NOT NULL AS has_tile")
    )


def sample_sparse(rows: DataFrame, tiles: DataFrame, name: str) -> DataFrame:
    """Like `sample`, for rows that are cheap to compute twice and cover only part of the layer.

    Each referenced tile key carries a bitmask of the bands that contain rows, and only those bands are shuffled.
    Each tile therefore has a single fixed-size key, regardless of the row count.
    """
    band_mask = F.expr(
        f"bit_or(shiftleft(1L, int(pmod(cell_row, {TILE_SIZE}) DIV {_BAND_LINES}))) AS bands"
    )
    matched_tiles = filter_by_tiles(
        tiles, rows.groupBy(*named(grid.cell_to_tile())).agg(band_mask), add=["bands"]
    )
    return sample(
        rows,
        matched_tiles,
        name,
        lines=f"getbit(bands, int(line DIV {_BAND_LINES})) = 1",
    )


def read_spans(spans: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add `values`: cells first_col to last_col of cell_row, all within tile_col. Drop spans with no stored tile."""
    start = f"first_col - tile_col * {TILE_SIZE} + 1"
    length = "last_col - first_col + 1"
    joined = spans.join(force_sort_merge_join(strips(tiles)), ["tile_col", "cell_row"])
    return joined.selectExpr(
        *spans.columns, f"slice(strip, int({start}), int({length})) AS `values`"
    )


class PaddedTile:
    """A tile padded with a halo of its neighbours' cells, `collar` cells wide.

    `values` uses NaN for nodata, and `stored` is a mask of the cells that belong to an existing tile.
    """

    def __init__(self, key: Record, pieces: Rows, collar: int):
        self.tile_col = key.tile_col
        self.tile_row = key.tile_row
        self.values = np.full((TILE_SIZE + 2 * collar,) * 2, np.nan)
        self.stored = np.zeros(self.values.shape, bool)
        slice_by_offset = {
            -1: slice(None, collar),
            0: slice(collar, -collar),
            1: slice(-collar, None),
        }
        for piece in pieces:
            window = slice_by_offset[piece.row_step], slice_by_offset[piece.col_step]
            self.values[window] = non_finite_to_nan(piece.cells).reshape(
                self.values[window].shape
            )
            self.stored[window] = True
        self.exists = bool(self.stored[collar, collar])


def map_padded(
    tiles: DataFrame, collar: int, func: Callable[[PaddedTile], Output], schema: str
) -> DataFrame:
    """Apply `func` to every stored tile, padded with a halo `collar` cells wide, using a single shuffle.

    The tiles are counted first to scale the number of tasks, so they should be materialized or cheap to compute.
    """

    def process_tile(key: Record, pieces: Rows) -> Output:
        tile = PaddedTile(key, pieces, collar)
        return func(tile) if tile.exists else ()

    return map_groups(
        explode_halo_pieces(tiles, collar),
        TILE_KEYS,
        process_tile,
        schema,
        size=_estimate_padded_bytes(tiles, collar),
    )


def map_padded_with(
    tiles: DataFrame,
    collar: int,
    other_df: DataFrame,
    func: Callable[[PaddedTile, Rows], Output],
    schema: str,
) -> DataFrame:
    """Like `map_padded`, but `func` also receives the rows of `other_df`, cogrouped by tile key."""

    def process_tile(key: Record, pieces: Rows, rows: Rows) -> Output:
        tile = PaddedTile(key, pieces, collar)
        return func(tile, rows) if tile.exists else ()

    return map_cogroups(
        explode_halo_pieces(tiles, collar),
        other_df,
        TILE_KEYS,
        process_tile,
        schema,
        size=_estimate_padded_bytes(tiles, collar),
    )


def _estimate_padded_bytes(tiles: DataFrame, collar: int) -> int:
    return 8 * (TILE_SIZE + 2 * collar) ** 2 * tiles.count()


def explode_halo_pieces(tiles: DataFrame, collar: int) -> DataFrame:
    """Emit each tile under its own key, and its edges and corners under the keys of its eight neighbours."""
    ranges = {
        -1: range(TILE_SIZE - collar, TILE_SIZE),
        0: range(TILE_SIZE),
        1: range(collar),
    }
    crop_exprs = {(0, 0): "cells"} | {
        (row, col): crop_sql(ranges[row], ranges[col]) for row, col in EIGHT_NEIGHBOURS
    }
    stack_args = ", ".join(
        f"{row_step}, {col_step}, {expr}"
        for (row_step, col_step), expr in crop_exprs.items()
    )
    return tiles.selectExpr(
        *TILE_KEYS,
        f"stack({len(crop_exprs)}, {stack_args}) AS (row_step, col_step, cells)",
    ).selectExpr(
        "tile_col - col_step AS tile_col",
        "tile_row - row_step AS tile_row",
        "row_step",
        "col_step",
        "cells",
    )


def crop_sql(rows: range, cols: range) -> str:
    """Build a SQL expression that extracts a fixed rectangle from column `cells` in row-major order."""
    row_starts = f"sequence({rows[0] * TILE_SIZE + cols[0]}, {rows[-1] * TILE_SIZE + cols[0]}, {TILE_SIZE})"
    if len(cols) == 1:
        return f"transform({row_starts}, place -> cells[place])"
    row_expr = (
        f"transform(sequence(start, start + {len(cols) - 1}), place -> cells[place])"
    )
    return f"flatten(transform({row_starts}, start -> {row_expr}))"
