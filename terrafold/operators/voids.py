"""Void filling by Laplace interpolation: every filled cell is the mean of its neighbours.

Laplace's equation is solved with the alternating Schwarz method. Each sweep solves windows of 3 by 3 tiles
exactly, using the current surrounding values as boundary conditions, and the windows shift by one tile per sweep.
A void that fits in one window converges in the first sweep, and a river of any length within a few. A lake many
windows wide also gets a coarse-grid correction between sweeps, with one unknown per tile corner, so the
number of sweeps does not grow with its size. Converged voids are excluded from later sweeps.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    explode,
    floor,
    greatest,
    inline,
    lit,
    size,
    xxhash64,
)

from terrafold.functions.grid import (
    TILE_KEYS,
    TILE_CELLS,
    TILE_SIZE,
    flat_index_to_cell,
)
from terrafold.functions.scalars import named
from terrafold.kernels.arrays import FOUR_NEIGHBOURS
from terrafold.kernels.solvers import (
    GridSystem,
    conjugate_gradients,
    find_neighbour_indices,
)
from terrafold.operators import linear
from terrafold.operators.regions import (
    TileComponents,
    stack_edge_neighbours,
    find_nodata_components,
)
from terrafold.operators.skew import join_skewed, force_sort_merge_join
from terrafold.operators.tiles import PaddedTile
from terrafold.session import materialize, materialize_and_count
from terrafold.tasks import Output, Record, Rows, map_cogroups, map_groups, map_rows

# A void has converged when a sweep changes no cell by more than this fraction of its boundary elevation.
TOLERANCE = 1e-6
_WINDOW_TILES = 3
_WINDOW_KEYS = ["window_col", "window_row"]
_CORNERS = tuple(itertools.product((-1, 0, 1), repeat=2))
# One row per piece: the part of one void in one tile. Per cell: the number of stored neighbours (degree), a bitmask
# of those inside the void (links), the sum of the other neighbours' values (load), and the current estimate (z).
_PIECE_SCHEMA = (
    "region long, tile_col long, tile_row long, origin_col long, origin_row long, fits boolean, low double, "
    "high double, change double, places array<int>, degree array<int>, links array<int>, load array<double>, "
    "z array<double>"
)


def interpolate_voids(tiles: DataFrame) -> DataFrame:
    """Return cell_col, cell_row and interpolated z for nodata cells of stored tiles, in voids that border on data."""
    pieces, converged = _init_estimates(tiles), []
    not_converged = (
        f"NOT fits AND change > {TOLERANCE}D * greatest(abs(low), abs(high))"
    )
    for sweep in itertools.count():
        if sweep > _WINDOW_TILES:
            pieces = _apply_coarse_correction(materialize(pieces))
        updated = map_groups(
            _assign_windows(pieces, sweep), _WINDOW_KEYS, _solve_window, _PIECE_SCHEMA
        )
        pieces, unconverged_count = materialize_and_count(updated, not_converged)
        if not unconverged_count:
            break
        active_voids = (
            pieces.where(not_converged)
            .selectExpr("region", "true AS moving")
            .distinct()
        )
        flagged = join_skewed(
            pieces,
            active_voids,
            ["region"],
            by=TILE_KEYS,
            how="left",
            table_rows=unconverged_count,
        )
        converged.append(flagged.where("moving IS NULL").drop("moving"))
        pieces = flagged.where("moving").drop("moving").withColumn("change", lit(0.0))
    cells = reduce(DataFrame.unionByName, converged, pieces).select(
        *TILE_KEYS, inline(arrays_zip("places", "z"))
    )
    return cells.select(*named(flat_index_to_cell("places")), "z")


def _init_estimates(tiles: DataFrame) -> DataFrame:
    """Return the pieces of all voids that border on data, with z set to the midrange of each void's boundary."""

    def describe_pieces(tile: PaddedTile, pieces: TileComponents) -> dict:
        neighbour_z = stack_edge_neighbours(tile.values)
        is_stored = stack_edge_neighbours(tile.stored)
        return {
            "low": pieces.reduce(np.fmin, np.fmin.reduce(neighbour_z, initial=np.inf)),
            "high": pieces.reduce(
                np.fmax, np.fmax.reduce(neighbour_z, initial=-np.inf)
            ),
            "places": pieces.split(np.arange(TILE_CELLS)),
            "degree": pieces.split(is_stored.sum(axis=0)),
            "links": pieces.split(
                np.packbits(
                    is_stored & np.isnan(neighbour_z), axis=0, bitorder="little"
                )
            ),
            "load": pieces.split(np.nansum(neighbour_z, axis=0)),
        }

    schema = "low double, high double, places array<int>, degree array<int>, links array<int>, load array<double>"
    pieces = materialize(find_nodata_components(tiles, describe_pieces, schema))
    voids = pieces.groupBy("region").agg(
        F.min("tile_col").alias("origin_col"),
        F.min("tile_row").alias("origin_row"),
        (
            greatest(*(F.max(name) - F.min(name) for name in TILE_KEYS)) < _WINDOW_TILES
        ).alias("fits"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    fillable_voids = voids.where(F.col("low") <= F.col("high"))
    initial_z = array_repeat(F.col("low") / 2 + F.col("high") / 2, size("places"))
    joined = join_skewed(
        pieces.drop("low", "high", "piece", "size"),
        fillable_voids,
        ["region"],
        by=TILE_KEYS,
    )
    return joined.withColumns({"z": initial_z, "change": lit(0.0)})


def _assign_windows(pieces: DataFrame, sweep: int) -> DataFrame:
    """Assign each piece to its own window and replicate it to the windows adjacent to its tile."""

    def window_key_sql(axis: str, offset: int) -> str:
        tile = f"tile_{axis} + if(fits, 0, {offset})"
        return f"{tile} - pmod({tile} - origin_{axis} - {sweep}, {_WINDOW_TILES}) AS window_{axis}"

    windows = (
        f"struct({window_key_sql('col', col)}, {window_key_sql('row', row)})"
        for row, col in ((0, 0), *FOUR_NEIGHBOURS)
    )
    return pieces.selectExpr(
        "*", f"inline(array_distinct(array({', '.join(windows)})))"
    )


def _solve_window(window: Record, rows: Rows) -> Output:
    """Solve for the pieces inside a window, holding the surrounding pieces fixed at their current estimates."""
    pieces = list(rows)
    sizes = np.array([len(piece.places) for piece in pieces])
    tile_offsets = np.array(
        [rows["tile_row"] - window.window_row, rows["tile_col"] - window.window_col]
    )
    is_inside = ((tile_offsets >= 0) & (tile_offsets < _WINDOW_TILES)).all(axis=0)
    if not is_inside.any():
        return
    coords = np.repeat(tile_offsets * TILE_SIZE, sizes, axis=1) + np.divmod(
        rows["places"], TILE_SIZE
    )
    is_unknown = np.repeat(is_inside, sizes)
    z = rows["z"]
    neighbours = find_neighbour_indices(*coords)[:, is_unknown]
    is_coupled = (neighbours >= 0) & is_unknown[neighbours]
    is_fixed = (neighbours >= 0) & ~is_unknown[neighbours]
    system = GridSystem(
        *coords[:, is_unknown],
        rows["degree"][is_unknown] * 1.0,
        np.array(is_coupled, float, order="C"),
    )
    rhs = rows["load"][is_unknown] + (is_fixed * z[neighbours]).sum(axis=0)

    scales = np.maximum(np.abs(rows["low"]), np.abs(rows["high"]))[is_inside]
    tolerance = TOLERANCE / 20 * max(scales.min(), scales.max() / 1e6)
    solution = conjugate_gradients(
        system.multiply, system.precondition, rhs, z[is_unknown], tolerance
    )
    yield _update_estimates(
        list(itertools.compress(pieces, is_inside)),
        np.split(solution, np.cumsum(sizes[is_inside])[:-1]),
    )


def _update_estimates(pieces: list[Record], estimates: list[np.ndarray]) -> dict:
    """Apply new estimates, clipped to the boundary range, and add each piece's largest absolute update to `change`."""
    estimates = [z.clip(piece.low, piece.high) for piece, z in zip(pieces, estimates)]
    changes = [
        piece.change + np.abs(z - piece.z).max() for piece, z in zip(pieces, estimates)
    ]
    columns = {
        name: [getattr(piece, name) for piece in pieces] for name in vars(pieces[0])
    }
    return {**columns, "z": estimates, "change": changes}


def _compute_bilinear_weights(
    flat_indices: np.ndarray, row_step: int = 0, col_step: int = 0
) -> np.ndarray:
    """Return the bilinear weights of the nine nearest tile corners at each cell, optionally offset to a neighbour."""
    rows, cols = np.divmod(flat_indices, TILE_SIZE)
    axis_weights = (
        1 - np.abs(np.arange(-1, TILE_SIZE + 1) / TILE_SIZE - np.c_[[-1, 0, 1]])
    ).clip(0)
    row_weights = axis_weights.take(rows + row_step + 1, axis=1)
    col_weights = axis_weights.take(cols + col_step + 1, axis=1)
    return (row_weights[:, None] * col_weights).reshape(len(_CORNERS), -1)


def _apply_coarse_correction(pieces: DataFrame) -> DataFrame:
    """Add the coarse-grid correction, bilinear between tile corners, that minimizes the error of the estimates."""

    def restrict(piece: Record) -> Output:
        basis = _compute_bilinear_weights(piece.places)
        couplings = (
            _compute_bilinear_weights(piece.places, *offset) * (piece.links >> bit & 1)
            for bit, offset in enumerate(FOUR_NEIGHBOURS)
        )
        basis_laplacian = basis * piece.degree - sum(couplings)
        entries = basis_laplacian @ basis.T
        rhs = basis @ piece.load - basis_laplacian @ piece.z
        # Regularize the diagonal: basis functions that coincide on all cells of a void would make the system singular.
        entries += np.diag(1e-12 * (basis**2).sum(axis=1))
        scale = max(abs(piece.low), abs(piece.high))
        row_idx, col_idx = np.nonzero((entries != 0) | np.diag(rhs != 0))
        yield {
            "first": row_idx,
            "second": col_idx,
            "entry": entries[row_idx, col_idx],
            "load": rhs[row_idx] / scale,
        }

    def prolongate(_: Record, rows: Rows, corners: Rows) -> Output:
        corrections = np.zeros(len(_CORNERS))
        corrections[corners["corner"]] = corners["solution"]
        tile_pieces = list(rows)
        yield _update_estimates(
            tile_pieces,
            [
                p.z
                + max(abs(p.low), abs(p.high))
                * corrections
                @ _compute_bilinear_weights(p.places)
                for p in tile_pieces
            ],
        )

    def coarse_node_id(corner: str) -> Column:
        row_step = floor(F.col(corner) / 3) - 1
        col_step = F.col(corner) % 3 - 1
        return xxhash64(
            "region", F.col("tile_row") + row_step, F.col("tile_col") + col_step
        )

    keys = ["region", *TILE_KEYS]
    terms = materialize(
        map_rows(
            pieces,
            restrict,
            "first int, second int, entry double, load double",
            keep=keys,
        )
    )
    terms = terms.withColumns(
        {"i": coarse_node_id("first"), "j": coarse_node_id("second")}
    )
    matrix = terms.where(F.col("entry") != 0)
    rhs = terms.where(F.col("first") == F.col("second"))
    corrections = linear.solve(matrix, rhs, tolerance=TOLERANCE / 1e4)
    corners = (
        pieces.select(*keys)
        .distinct()
        .withColumn("corner", explode(lit(list(range(len(_CORNERS))))))
    )
    corners = corners.withColumn("i", coarse_node_id("corner")).join(
        force_sort_merge_join(corrections), "i"
    )
    return map_cogroups(pieces, corners, keys, prolongate, _PIECE_SCHEMA)
