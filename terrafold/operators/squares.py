"""Cell sets encoded as bitmasks: one 64-bit word per 8x8 square of cells, in row-major order from bit 0.

Viewsheds overlap heavily. Bitmasks reduce their row count by a factor of 64, and Spark's built-in bitwise
functions can count, union and compare them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from terrafold.functions.grid import TILE_KEYS, TILE_SIZE
from terrafold.kernels.arrays import blocks
from terrafold.tasks import Rows

SQUARE_KEYS = ["square_col", "square_row"]
SIDE = 8
_SIDE_BITS = 3
_BIT_POSITIONS = np.arange(SIDE * SIDE)


def with_square(cells: DataFrame) -> DataFrame:
    """Add each cell's square keys and its `bit` position within that square."""
    keys = (
        f"shiftright(cell_{axis}, {_SIDE_BITS}) AS square_{axis}"
        for axis in ("col", "row")
    )
    return cells.selectExpr(
        "*",
        *keys,
        f"int(pmod(cell_row, {SIDE}) * {SIDE} + pmod(cell_col, {SIDE})) AS bit",
    )


def mask_sql(condition: str) -> str:
    """Return a SQL aggregate that builds a bitmask of the rows from `with_square` that satisfy `condition`."""
    return f"bit_or(if({condition}, shiftleft(1L, bit), 0L))"


def explode_mask(squares: DataFrame, mask: str) -> DataFrame:
    """Explode each row into one per `bit` set in the SQL expression `mask`, adding its cell_col and cell_row."""
    bits = squares.selectExpr(
        "*", f"explode(sequence(0, {SIDE * SIDE - 1})) AS bit"
    ).where(f"getbit({mask}, bit) = 1")
    return bits.selectExpr(
        "*",
        f"square_col * {SIDE} + bit % {SIDE} AS cell_col",
        f"square_row * {SIDE} + bit DIV {SIDE} AS cell_row",
    )


def with_tile(squares: DataFrame) -> DataFrame:
    """Add the keys of the tile that contains each square."""
    return squares.withColumns(
        {
            tile_key: expr(f"{square_key} DIV {TILE_SIZE // SIDE}")
            for tile_key, square_key in zip(TILE_KEYS, SQUARE_KEYS)
        }
    )


class WindowSquares:
    """The squares that contain any cell set in `cell_mask`, for a window whose first cell is at (`top`, `left`)."""

    def __init__(self, top: int, left: int, cell_mask: np.ndarray):
        padded_size = (len(cell_mask) // SIDE + 2) * SIDE
        self._margins = [
            (start % SIDE, padded_size - len(cell_mask) - start % SIDE)
            for start in (top, left)
        ]
        self._used = np.nonzero(
            blocks(np.pad(cell_mask, self._margins), SIDE).any(axis=2)
        )
        self.keys = {
            "square_col": left // SIDE + self._used[1],
            "square_row": top // SIDE + self._used[0],
        }

    def cut(self, window: np.ndarray) -> np.ndarray:
        """Return a window's values indexed by square and bit position."""
        return blocks(np.pad(window, self._margins), SIDE)[self._used]

    def masks(self, window: np.ndarray) -> np.ndarray:
        """Pack a boolean window into one 64-bit mask per square."""
        return np.packbits(self.cut(window), bitorder="little").view("<i8")


def places(squares: Rows, mask_col: str) -> np.ndarray:
    """Return the flat index within its tile of each cell set in `mask_col`, including duplicates."""
    is_set = np.unpackbits(
        squares[mask_col].astype("<i8").view(np.uint8), bitorder="little"
    ).view(bool)
    square_offsets = (
        squares["square_row"] * SIDE % TILE_SIZE * TILE_SIZE
        + squares["square_col"] * SIDE % TILE_SIZE
    )
    return np.add.outer(
        square_offsets, _BIT_POSITIONS // SIDE * TILE_SIZE + _BIT_POSITIONS % SIDE
    ).ravel()[is_set]
