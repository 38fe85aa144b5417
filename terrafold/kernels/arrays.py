"""Array helpers shared by the tile tasks. A flat index (`place` column) is a cell's row-major index in its tile."""

from __future__ import annotations

import numpy as np

from terrafold.functions.grid import AXIS_BITS, TILE_CELLS, TILE_SIZE, cell_id

# (row offset, column offset) of each neighbour of a cell or tile, in row-major order.
EIGHT_NEIGHBOURS = (
    (-1, -1),
    (-1, 0),
    (-1, 1),
    (0, -1),
    (0, 1),
    (1, -1),
    (1, 0),
    (1, 1),
)
FOUR_NEIGHBOURS = ((-1, 0), (0, -1), (0, 1), (1, 0))


def non_finite_to_nan(values: np.ndarray) -> np.ndarray:
    """Return a copy with non-finite values replaced by NaN."""
    return np.where(np.isfinite(values), values, np.nan)


def as_grid(cells: np.ndarray | None) -> np.ndarray:
    """Return a tile's cells as a writable 2D array with NaN for nodata; a missing tile is all nodata."""
    if cells is None:
        return np.full((TILE_SIZE, TILE_SIZE), np.nan)
    return non_finite_to_nan(cells).reshape(TILE_SIZE, TILE_SIZE)


def scatter(flat_indices: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    """Build a flat tile array with `values` at `flat_indices` and nodata elsewhere."""
    cells = np.full(TILE_CELLS, np.nan)
    cells[flat_indices] = values
    return cells


def shift_grid(
    padded: np.ndarray, row_offset: int = 0, col_offset: int = 0, collar: int = 1
) -> np.ndarray:
    """Return a view of a padded grid's interior, shifted by the given offsets. `collar` is the halo width."""
    rows, cols = padded.shape
    return padded[
        collar + row_offset : rows - collar + row_offset,
        collar + col_offset : cols - collar + col_offset,
    ]


def to_global_cell_columns(
    tile, rows: np.ndarray, cols: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert offsets from a tile's north-west corner to global cell coordinates."""
    return {
        "cell_col": tile.tile_col * TILE_SIZE + cols,
        "cell_row": tile.tile_row * TILE_SIZE + rows,
    }


def node_ids(tile, local_ids: np.ndarray) -> np.ndarray:
    """Convert tile-local IDs to global graph node IDs. A flat index maps to the ID of its cell."""
    overflow, indices = np.divmod(local_ids.astype(np.int64), TILE_CELLS)
    return (overflow << 2 * AXIS_BITS) + cell_id(
        **to_global_cell_columns(tile, *np.divmod(indices, TILE_SIZE))
    )


def offsets_in_tile(tile, cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert cell IDs to row and column offsets from a tile's north-west corner."""
    rows, cols = np.divmod(cell_ids, 1 << AXIS_BITS)
    return rows - tile.tile_row * TILE_SIZE, cols - tile.tile_col * TILE_SIZE


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive integer ranges into parallel arrays of range indices and values."""
    starts = starts.astype(np.int64)
    counts = np.maximum(ends.astype(np.int64) - starts + 1, 0)
    range_indices = np.repeat(np.arange(len(starts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def blocks(grid: np.ndarray, size: int) -> np.ndarray:
    """Split a square grid into blocks, indexed by block row, block column and cell within the block."""
    count = len(grid) // size
    return (
        grid.reshape(count, size, count, size)
        .swapaxes(1, 2)
        .reshape(count, count, size * size)
    )


def interpolate_bilinear(
    grid: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Interpolate at each pair of fractional row and column; NaN if any of the four surrounding cells is nodata."""
    top = np.floor(rows).astype(int)
    left = np.floor(cols).astype(int)
    row_frac = (rows - top)[:, None]
    col_frac = cols - left
    col_interp = grid[:, left] * (1 - col_frac) + grid[:, left + 1] * col_frac
    return col_interp[top] * (1 - row_frac) + col_interp[top + 1] * row_frac
