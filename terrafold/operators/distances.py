"""Compute shortest-path distances, in cell steps, within an area that spans many tiles, such as a flat or a river.

Each tile first estimates the distances on both sides of its boundary. Where adjacent tiles disagree, whole blocks
of tiles are searched at once as bit masks, seeded with the lower estimates. A path therefore needs one shuffle round
per block it crosses (a block is several kilometres wide), and no task processes more than one block of cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from terrafold.functions import grid
from terrafold.functions.grid import TILE_KEYS, TILE_SIZE, cell_id
from terrafold.kernels.arrays import to_global_cell_columns, offsets_in_tile, shift_grid
from terrafold.kernels.graphs import UNREACHED, propagate_distances_in_place
from terrafold.operators.skew import broadcast_if_small
from terrafold.session import materialize, materialize_and_count
from terrafold.tasks import Output, Record, Rows, map_cogroups

BLOCK_BITS = 4
_EDGE_SCHEMA = "tile_col long, tile_row long, cell long, steps long"
ESTIMATE_SCHEMA = f"{_EDGE_SCHEMA}, is_final boolean, area binary"
_PADDED_TILE_SIZE = TILE_SIZE + 2


def estimates(
    tile: Record, area_mask: np.ndarray, steps: np.ndarray, is_final: bool = False
) -> Output:
    """Yield a tile's `ESTIMATE_SCHEMA` rows from its `area_mask` and locally computed `steps`.

    Both arrays include a one-cell halo around the tile. Set `is_final` if the distances are known to be exact.
    """
    yield {**_build_boundary_row(tile, area_mask, steps), "is_final": is_final}
    if not is_final:
        yield {"area": np.packbits(area_mask).tobytes()}


def resolve_boundary_distances(tile_estimates: DataFrame) -> DataFrame:
    """Resolve all tiles' `estimates` into the exact `steps` of each reachable `cell` on both sides of a tile boundary."""
    tile_estimates = materialize(tile_estimates)
    block_id = grid.cell_id(*grid.ancestor_tile(BLOCK_BITS).values())
    edge_columns = [*TILE_KEYS, "cell", "steps"]

    def reconcile_estimates(edges: DataFrame) -> tuple[DataFrame, int]:
        min_steps = F.min("steps").over(Window.partitionBy("cell"))
        reconciled = edges.withColumns(
            {
                "undercut": col("steps") > min_steps,
                "steps": min_steps,
                "block": block_id,
            }
        )
        return materialize_and_count(reconciled, "undercut")

    area_masks = tile_estimates.dropna(subset="area").select(
        *TILE_KEYS, "area", block_id.alias("block")
    )
    edges, correction_count = reconcile_estimates(
        tile_estimates.where("NOT is_final").select(edge_columns)
    )
    while correction_count:
        stale_blocks = broadcast_if_small(
            edges.where("undercut").select("block").distinct(), correction_count
        )
        cogroup_inputs = (
            df.join(stale_blocks, "block", "left_semi") for df in (area_masks, edges)
        )
        recomputed = map_cogroups(
            *cogroup_inputs, ["block"], _search_block, _EDGE_SCHEMA
        )
        edges, correction_count = reconcile_estimates(
            recomputed.union(
                edges.join(stale_blocks, "block", "left_anti").select(edge_columns)
            )
        )
    return (
        tile_estimates.where("is_final")
        .select(edge_columns)
        .union(edges.select(edge_columns))
        .where(col("steps") < UNREACHED)
    )


def build_known_distance_grid(
    origin: Record, shape: tuple[int, int], halo: int, edges: Rows
) -> np.ndarray:
    """Return a grid seeded with the known boundary distances, starting `halo` cells before the `origin` tile."""
    steps = np.full(shape, UNREACHED, np.int32)
    rows, cols = offsets_in_tile(origin, edges["cell"])
    steps[rows + halo, cols + halo] = edges["steps"]
    return steps


def _build_boundary_row(tile: Record, area_mask: np.ndarray, steps: np.ndarray) -> dict:
    on_boundary = area_mask.copy()
    on_boundary[2:-2, 2:-2] = False
    rows, cols = np.nonzero(on_boundary)
    cell_ids = cell_id(**to_global_cell_columns(tile, rows - 1, cols - 1))
    return {
        "tile_col": tile.tile_col,
        "tile_row": tile.tile_row,
        "cell": cell_ids,
        "steps": steps[on_boundary],
    }


def _search_block(_: Record, tiles: Rows, edges: Rows) -> Output:
    origin = Record(tile_col=tiles["tile_col"].min(), tile_row=tiles["tile_row"].min())

    def get_tile_slices(tile: Record) -> tuple[slice, slice]:
        top = (tile.tile_row - origin.tile_row) * TILE_SIZE
        left = (tile.tile_col - origin.tile_col) * TILE_SIZE
        return np.s_[top : top + _PADDED_TILE_SIZE, left : left + _PADDED_TILE_SIZE]

    def unpack_area_mask(tile: Record) -> np.ndarray:
        return (
            np.unpackbits(
                np.frombuffer(tile.area, np.uint8), count=_PADDED_TILE_SIZE**2
            )
            .reshape(_PADDED_TILE_SIZE, -1)
            .view(bool)
        )

    # Allocate a single grid per block. Padding and cells outside the area stay 0, which excludes them from the search.
    padded = np.zeros(
        [
            np.ptp(tiles[name]) * TILE_SIZE + _PADDED_TILE_SIZE + 2
            for name in ("tile_row", "tile_col")
        ],
        np.int32,
    )
    steps = shift_grid(padded)
    for tile in tiles:
        steps[get_tile_slices(tile)][unpack_area_mask(tile)] = UNREACHED
    reached = edges.where(edges["steps"] < UNREACHED)
    rows, cols = offsets_in_tile(origin, reached["cell"])
    frontier = (rows + 2) * padded.shape[1] + cols + 2
    padded.put(frontier, reached["steps"])
    propagate_distances_in_place(padded, np.unique(frontier))
    return (
        _build_boundary_row(tile, unpack_area_mask(tile), steps[get_tile_slices(tile)])
        for tile in tiles
    )
