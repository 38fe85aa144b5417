"""Fill closed depressions to their spill elevation across tiles.

Each tile merges its cells into the few basins whose spill level depends on other tiles. The spill edges between
those basins form a small graph, whose spill levels are then joined back to the tiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, greatest, inline, least

from terrafold.functions.grid import TILE_KEYS, TILE_SIZE, cell_id
from terrafold.kernels.arrays import (
    EIGHT_NEIGHBOURS,
    to_global_cell_columns,
    shift_grid,
)
from terrafold.kernels.graphs import merge_basins
from terrafold.operators.graphs import MAX_TASK_ROWS, NO_NODE, compute_spill_levels
from terrafold.operators.tiles import PaddedTile, map_padded, with_tile_of_node
from terrafold.session import materialize
from terrafold.tasks import Output, Record, Rows, map_cogroups

# Per cell: its elevation, the minimum level at which it can drain out of its basin, and that basin's index into
# `anchors`. A basin is identified by its *anchor*, the id of one of its cells.
_TERRAIN_SCHEMA = (
    "z array<double>, floor array<double>, basin array<int>, anchors array<long>"
)
# The lowest spill edge between each pair of basins within a tile.
_INNER_SPILL_EDGES_SCHEMA = "a array<long>, b array<long>, height array<double>"
# Each edge that crosses the tile boundary, with the basin on this side; the adjacent tile emits the other side.
_BOUNDARY_SPILL_EDGES_SCHEMA = "inside array<long>, outside array<long>, anchor array<long>, rim_height array<double>"
_BASINS_SCHEMA = f"tile_col long, tile_row long, {_TERRAIN_SCHEMA}, {_INNER_SPILL_EDGES_SCHEMA}, {_BOUNDARY_SPILL_EDGES_SCHEMA}"


def fill_depressions(tiles: DataFrame, max_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Return cell_col, cell_row, z and filled_z for every cell below the lowest level at which it drains to nodata."""
    basins = materialize(map_padded(tiles, 1, _build_tile_basins, _BASINS_SCHEMA))
    inner_edges = basins.select(inline(arrays_zip("a", "b", "height")))
    boundary_edges = (
        basins.select(inline(arrays_zip("inside", "outside", "anchor", "rim_height")))
        .groupBy(least("inside", "outside"), greatest("inside", "outside"))
        .agg(
            F.min("anchor").alias("a"),
            F.max("anchor").alias("b"),
            F.min("rim_height").alias("height"),
        )
    )
    levels = compute_spill_levels(
        inner_edges.union(boundary_edges.select("a", "b", "height")), max_rows
    )
    terrain = basins.select(*TILE_KEYS, "z", "floor", "basin", "anchors")
    schema = "cell_col long, cell_row long, z double, filled_z double"
    return map_cogroups(
        terrain, with_tile_of_node(levels), TILE_KEYS, _compute_filled_cells, schema
    )


def _build_tile_basins(tile: PaddedTile) -> Output:
    """Yield one `_BASINS_SCHEMA` row. The graph nodes are the padded tile's cells, followed by a virtual drain node."""
    node_grid = np.arange(tile.values.size).reshape(tile.values.shape)
    drain = tile.values.size
    rows, cols = np.divmod(node_grid.ravel(), len(node_grid))
    node_ids = np.append(
        cell_id(**to_global_cell_columns(tile, rows - 1, cols - 1)), NO_NODE
    )
    in_tile = np.zeros(drain + 1, bool)
    in_tile[shift_grid(node_grid)] = True

    a, b, height = _build_spill_edges(tile.values, node_grid, in_tile)
    anchor, floor = merge_basins(a, b, height, in_tile, drain)
    anchors, basin = np.unique(node_ids[anchor[in_tile]], return_inverse=True)
    terrain = {
        "z": shift_grid(tile.values),
        "floor": floor[in_tile],
        "basin": basin,
        "anchors": anchors,
    }

    crosses_boundary = (in_tile[a] != in_tile[b]) & (b != drain)
    inside = np.where(in_tile[a], a, b)[crosses_boundary]
    outside = np.where(in_tile[a], b, a)[crosses_boundary]
    boundary_edges = {
        "inside": node_ids[inside],
        "outside": node_ids[outside],
        "anchor": node_ids[anchor[inside]],
        "rim_height": height[crosses_boundary],
    }

    inter_basin_edges = np.flatnonzero(~crosses_boundary & (anchor[a] != anchor[b]))
    sorted_edges = inter_basin_edges[np.argsort(height[inter_basin_edges])]
    basin_pairs = anchor[a[sorted_edges]] * len(in_tile) + anchor[b[sorted_edges]]
    lowest = sorted_edges[np.unique(basin_pairs, return_index=True)[1]]
    inner_edges = {
        "a": node_ids[anchor[a[lowest]]],
        "b": node_ids[anchor[b[lowest]]],
        "height": height[lowest],
    }
    yield terrain | inner_edges | boundary_edges


def _build_spill_edges(
    padded: np.ndarray, node_grid: np.ndarray, in_tile: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return endpoints and heights of the edges from each tile cell to its neighbours and, next to nodata, the drain."""
    z = padded.ravel()
    a, b = _find_adjacent_cells(padded, node_grid)
    height = np.maximum(z[a], z[b])
    is_valid = (in_tile[a] | in_tile[b]) & ~np.isnan(height)
    borders_nodata = np.isnan(
        sum(shift_grid(padded, *offset) for offset in EIGHT_NEIGHBOURS)
    )
    outlets = shift_grid(node_grid)[borders_nodata & ~np.isnan(shift_grid(padded))]
    drains = np.full(len(outlets), node_grid.size)
    return (
        np.r_[a[is_valid], outlets],
        np.r_[b[is_valid], drains],
        np.r_[height[is_valid], z[outlets]],
    )


def _find_adjacent_cells(
    z: np.ndarray, node_grid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of adjacent cells. A diagonal is included only if it is lower than both orthogonal detours."""
    north_west = np.s_[:-1, :-1]
    north_east = np.s_[:-1, 1:]
    south_west = np.s_[1:, :-1]
    south_east = np.s_[1:, 1:]
    keep_nw_se = np.maximum(z[north_west], z[south_east]) < np.minimum(
        z[north_east], z[south_west]
    )
    keep_ne_sw = np.maximum(z[north_east], z[south_west]) < np.minimum(
        z[north_west], z[south_east]
    )
    return (
        np.r_[
            node_grid[:, :-1].ravel(),
            node_grid[:-1].ravel(),
            node_grid[north_west][keep_nw_se],
            node_grid[north_east][keep_ne_sw],
        ],
        np.r_[
            node_grid[:, 1:].ravel(),
            node_grid[1:].ravel(),
            node_grid[south_east][keep_nw_se],
            node_grid[south_west][keep_ne_sw],
        ],
    )


def _compute_filled_cells(tile: Record, terrain: Rows, levels: Rows) -> Output:
    """Yield the cells of a tile that are below their own `floor` or their basin's spill level."""
    anchors, z = terrain["anchors"], terrain["z"]
    basin_levels = np.full(len(anchors), -np.inf)
    basin_levels[np.searchsorted(anchors, levels["node"])] = levels["level"]
    filled_z = np.maximum(terrain["floor"], basin_levels[terrain["basin"]])
    indices = np.flatnonzero(filled_z > z)
    yield {
        **to_global_cell_columns(tile, *np.divmod(indices, TILE_SIZE)),
        "z": z[indices],
        "filled_z": filled_z[indices],
    }
