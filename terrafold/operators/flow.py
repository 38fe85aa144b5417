"""Route flow from each cell to one of its eight neighbours (D8) and compute flow accumulation.

A cell drains along its steepest descent. On a flat, it drains towards the nearest cell of that flat with a lower
neighbour. That cell may be in another tile, so these distances are first reconciled along tile boundaries. Each
tile then traces its flow paths locally, and only its boundary cells take part in the cross-tile accumulation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, arrays_zip, explode, inline

from terrafold.functions.grid import (
    TILE_KEYS,
    TILE_BYTES,
    TILE_CELLS,
    TILE_SIZE,
    cell_id,
)
from terrafold.kernels.arrays import (
    EIGHT_NEIGHBOURS,
    to_global_cell_columns,
    node_ids,
    offsets_in_tile,
    shift_grid,
)
from terrafold.kernels.graphs import (
    UNREACHED,
    find_terminal_nodes,
    propagate_distances,
    accumulate_upstream,
)
from terrafold.operators import distances
from terrafold.operators.graphs import MAX_TASK_ROWS, NO_NODE, accumulate_paths
from terrafold.operators.tiles import (
    PaddedTile,
    map_padded,
    map_padded_with,
    with_tile_of_node,
)
from terrafold.session import materialize_and_count
from terrafold.tasks import Output, Record, Rows, map_cogroups

# Any halo of 2 or more cells gives the same result; a wider one resolves more flats without a shuffle.
_FLAT_HALO_CELLS = 48
_NEIGHBOUR_OFFSETS = np.array(EIGHT_NEIGHBOURS)
_ROUTES_SCHEMA = "tile_col long, tile_row long, successor array<int>, node array<long>, next array<long>, weight array<long>"


def compute_flow_accumulation(
    tiles: DataFrame, max_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return each data cell's upstream_cells (including itself) and the sink_col and sink_row where its path ends."""
    routes = map_padded_with(
        tiles, 2, _compute_flat_distances(tiles), _route_tile_flow, _ROUTES_SCHEMA
    )
    routes, tile_count = materialize_and_count(routes)
    boundary_totals = accumulate_paths(
        routes.select(inline(arrays_zip("node", "next", "weight"))), max_rows
    )
    # Send each boundary cell to its own tile, which needs its sink, and to the downstream tile, which needs its total.
    with_recipients = boundary_totals.withColumn(
        "addressee", explode(array_remove(array("node", "next"), NO_NODE))
    )
    schema = "cell_col long, cell_row long, upstream_cells long, sink_col long, sink_row long"
    messages = with_tile_of_node(with_recipients, "addressee")
    successors = routes.select(*TILE_KEYS, "successor")
    return map_cogroups(
        successors,
        messages,
        TILE_KEYS,
        _accumulate_tile_flow,
        schema,
        size=tile_count * TILE_BYTES,
    )


def _compute_flat_distances(tiles: DataFrame) -> DataFrame:
    """Return the exact `steps` to a cell with a lower neighbour, for flat cells on both sides of each tile boundary.

    A tile's local estimate for these cells is exact if the path fits within its halo. Only wider flats are shuffled.
    """

    def estimate_distances(tile: PaddedTile) -> Output:
        steps = shift_grid(
            _compute_steps_to_descent(tile, np.full(tile.values.shape, UNREACHED)),
            collar=_FLAT_HALO_CELLS - 1,
        )
        # Adjacent cells with no lower neighbour have equal elevation, so this mask alone determines connectivity.
        is_flat = (steps > 0) & ~np.isnan(
            shift_grid(tile.values, collar=_FLAT_HALO_CELLS - 1)
        )
        exceeds_halo = is_flat & (steps > _FLAT_HALO_CELLS - 2)
        exceeds_halo[2:-2, 2:-2] = False
        return distances.estimates(
            tile, is_flat, steps, is_final=not exceeds_halo.any()
        )

    return distances.resolve_boundary_distances(
        map_padded(
            tiles, _FLAT_HALO_CELLS, estimate_distances, distances.ESTIMATE_SCHEMA
        )
    )


def _compute_steps_to_descent(tile: PaddedTile, known: np.ndarray) -> np.ndarray:
    """Count steps through equal-height cells of the padded tile to one with a lower neighbour, seeded with `known`."""
    nan_padded = np.pad(tile.values, 1, constant_values=np.nan)
    has_descent = np.any(
        [shift_grid(nan_padded, *offset) < tile.values for offset in EIGHT_NEIGHBOURS],
        axis=0,
    )
    return propagate_distances(tile.values, np.where(has_descent, 0, known))


def _compute_flow_directions(tile: PaddedTile, known: Rows) -> np.ndarray:
    """Return each cell's flow direction as row and column offsets, both 0 for a sink. Ties go to the first direction."""

    def stack_neighbours(padded: np.ndarray) -> np.ndarray:
        return np.stack(
            [shift_grid(padded, *offset, collar=2) for offset in EIGHT_NEIGHBOURS]
        )

    padded_steps = _compute_steps_to_descent(
        tile, distances.build_known_distance_grid(tile, tile.values.shape, 2, known)
    )
    steps = shift_grid(padded_steps, collar=2)
    slopes = (
        shift_grid(tile.values, collar=2) - stack_neighbours(tile.values)
    ) / np.hypot(*_NEIGHBOUR_OFFSETS.T)[:, None, None]
    steepest = np.fmax(slopes, 0).argmax(axis=0)
    nearest_exit = np.where(
        slopes == 0, stack_neighbours(padded_steps), UNREACHED
    ).argmin(axis=0)
    return (
        _NEIGHBOUR_OFFSETS[np.where(steps == 0, steepest, nearest_exit).ravel()].T
        * (steps < UNREACHED).ravel()
    )


def _route_tile_flow(tile: PaddedTile, known: Rows) -> Output:
    """Yield each cell's successor within the tile (-1 for nodata) and the tile's part of the cross-tile graph.

    A boundary cell points directly to the terminal cell of its path in this tile. That terminal is weighted by the
    number of cells that drain to it, and points into the next tile if the path continues there.
    """
    indices = np.arange(TILE_CELLS)
    is_data = ~np.isnan(shift_grid(tile.values, collar=2)).ravel()
    position = np.array(np.divmod(indices, TILE_SIZE))
    target = position + _compute_flow_directions(tile, known)
    exits_tile = ((target < 0) | (target >= TILE_SIZE)).any(axis=0)
    successor = np.where(exits_tile, indices, target[0] * TILE_SIZE + target[1])
    terminal = find_terminal_nodes(successor)

    boundary = np.flatnonzero(
        is_data & ((position == 0) | (position == TILE_SIZE - 1)).any(axis=0)
    )
    nodes = np.union1d(boundary, terminal[boundary])
    next_in_tile = np.where(
        terminal[nodes] == nodes, NO_NODE, node_ids(tile, terminal[nodes])
    )
    yield {
        "successor": np.where(is_data, successor, -1),
        "node": node_ids(tile, nodes),
        "next": np.where(
            exits_tile[nodes],
            cell_id(**to_global_cell_columns(tile, *target[:, nodes])),
            next_in_tile,
        ),
        "weight": np.bincount(terminal, minlength=TILE_CELLS)[nodes],
    }


def _accumulate_tile_flow(tile: Record, routes: Rows, messages: Rows) -> Output:
    """Yield each cell's flow accumulation and sink, given the inflow from other tiles and the boundary cells' sinks."""

    def to_local_indices(cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, cols = offsets_in_tile(tile, cell_ids)
        return rows * TILE_SIZE + cols, (np.minimum(rows, cols) >= 0) & (
            np.maximum(rows, cols) < TILE_SIZE
        )

    indices = np.arange(TILE_CELLS)
    is_data = routes["successor"] >= 0
    successor = np.where(is_data, routes["successor"], indices)
    source_idx, in_tile = to_local_indices(messages["node"])
    weights = np.ones(TILE_CELLS, np.int64)
    sinks = node_ids(tile, indices)
    np.add.at(
        weights,
        to_local_indices(messages["next"][~in_tile])[0],
        messages["total"][~in_tile],
    )
    sinks[source_idx[in_tile]] = messages["last"][in_tile]
    sink_coords = to_global_cell_columns(
        tile, *offsets_in_tile(tile, sinks[find_terminal_nodes(successor)][is_data])
    )
    yield {
        **to_global_cell_columns(tile, *np.divmod(indices[is_data], TILE_SIZE)),
        "upstream_cells": accumulate_upstream(successor, weights)[is_data],
        "sink_col": sink_coords["cell_col"],
        "sink_row": sink_coords["cell_row"],
    }
