"""The Web Mercator tile grid.

Zoom level z has 2^z by 2^z tiles of 256 by 256 cells. Columns increase eastwards and rows southwards. Purely
arithmetic functions accept Columns, numbers and numpy arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

EARTH_RADIUS = 6378137.0
HALF_WORLD = math.pi * EARTH_RADIUS
CRS = "EPSG:3857"
CELL_TYPE = "float64"
BASE_ZOOM = 18
MAX_ZOOM = 30
TILE_BITS = 8
TILE_SIZE = 1 << TILE_BITS
TILE_CELLS = TILE_SIZE * TILE_SIZE
TILE_BYTES = 8 * TILE_CELLS
AXIS_BITS = BASE_ZOOM + TILE_BITS
AXIS_CELLS = 1 << AXIS_BITS

# Key column names shared by the operators.
LEVEL_KEYS = ["layer_name", "zoom"]
TILE_KEYS = ["tile_col", "tile_row"]
CELL_KEYS = ["cell_col", "cell_row"]
LEVEL_TILE_KEYS = LEVEL_KEYS + TILE_KEYS


def cell_width(zoom):
    """Return the width of a cell in map metres."""
    return 2 * HALF_WORLD / (TILE_SIZE * 2.0**zoom)


def tile_width(zoom):
    """Return the width of a tile in map metres."""
    return TILE_SIZE * cell_width(zoom)


def col_position(x, zoom):
    """Convert map x to a fractional cell column, measured from the grid's west edge."""
    return (x + HALF_WORLD) / cell_width(zoom)


def row_position(y, zoom):
    """Convert map y to a fractional cell row, measured from the grid's north edge."""
    return (HALF_WORLD - y) / cell_width(zoom)


def centre_x(cell_col, zoom):
    """Return the map x of the cell centres in a grid column."""
    return (cell_col + 0.5) * cell_width(zoom) - HALF_WORLD


def centre_y(cell_row, zoom):
    """Return the map y of the cell centres in a grid row."""
    return HALF_WORLD - (cell_row + 0.5) * cell_width(zoom)


def extent(zoom, col_min, row_min, col_max, row_max) -> dict:
    """Return the bounding box, in map metres, of an inclusive tile range."""
    width = tile_width(zoom)
    return {
        "xmin": col_min * width - HALF_WORLD,
        "ymin": HALF_WORLD - (row_max + 1) * width,
        "xmax": (col_max + 1) * width - HALF_WORLD,
        "ymax": HALF_WORLD - row_min * width,
    }


def cell_id(cell_col, cell_row):
    """Pack a cell's column and row into a single ID that sorts in row-major order."""
    return cell_row * AXIS_CELLS + cell_col


def unpack_cell_id(id_column: str) -> dict[str, Column]:
    """Unpack a column of `cell_id` values into cell_col and cell_row, ignoring bits above the row."""
    return {
        "cell_col": expr(f"{id_column} & {AXIS_CELLS - 1}"),
        "cell_row": expr(f"shiftright({id_column}, {AXIS_BITS}) & {AXIS_CELLS - 1}"),
    }


def point_to_cell(zoom: int) -> dict[str, Column]:
    """Return the cell containing the point in columns x and y. A cell includes its west and north edges."""
    return {
        "cell_col": expr(f"floor((x + {HALF_WORLD}D) / {cell_width(zoom)}D)"),
        "cell_row": expr(f"floor(({HALF_WORLD}D - y) / {cell_width(zoom)}D)"),
    }


def flat_index_to_cell(index_column: str = "place") -> dict[str, Column]:
    """Convert a flat index within the tile in columns tile_col and tile_row to global cell coordinates."""
    return {
        "cell_col": expr(f"tile_col * {TILE_SIZE} + {index_column} % {TILE_SIZE}"),
        "cell_row": expr(f"tile_row * {TILE_SIZE} + {index_column} DIV {TILE_SIZE}"),
    }


def cell_to_tile(
    cell_col: Column | str = "cell_col", cell_row: Column | str = "cell_row"
) -> dict[str, Column]:
    """Return the tile containing a cell."""
    return {
        "tile_col": shiftright(cell_col, TILE_BITS),
        "tile_row": shiftright(cell_row, TILE_BITS),
    }


def point_to_tile(zoom: int) -> dict[str, Column]:
    """Return the tile containing the point in columns x and y."""
    return cell_to_tile(**point_to_cell(zoom))


def ancestor_tile(num_levels: int) -> dict[str, Column]:
    """Return the ancestor, `num_levels` zoom levels lower, of the tile in columns tile_col and tile_row."""
    return {name: shiftright(name, num_levels) for name in TILE_KEYS}


def in_world_bounds(x: Column, y: Column) -> Column:
    """Check whether a point lies strictly inside the Web Mercator bounds; false for NaN."""
    return (F.abs(x) < HALF_WORLD) & (F.abs(y) < HALF_WORLD)


def tile_to_z_index(tile_col: int, tile_row: int) -> int:
    """Return a tile's Z-order (Morton) index, with column bits at even positions and row bits at odd ones."""
    # Reading binary digits as base-4 digits moves bit i to bit 2i.
    return int(f"{tile_col:b}", 4) + 2 * int(f"{tile_row:b}", 4)


def z_index(axes: Sequence[str] = tuple(TILE_KEYS)) -> Column:
    """Compute `tile_to_z_index` for two SQL expressions (default: tile_col, tile_row); null for out-of-range keys."""
    col, row = (
        f"if({name} BETWEEN 0 AND {2**MAX_ZOOM - 1}, bigint(conv(bin({name}), 4, 10)), NULL)"
        for name in axes
    )
    return expr(f"{col} + 2 * {row}")
