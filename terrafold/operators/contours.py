"""Trace contour lines with marching squares, and stitch arbitrary line segments across tiles.

A square is formed by four cell centres and belongs to the tile that contains its north-west cell. Each tile chains
the segments in its squares into polyline *pieces*, which are then ordered by matching their exit and entry edges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, arrays_zip, bool_and, posexplode

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, TILE_SIZE
from terrafold.kernels import graphs
from terrafold.kernels.arrays import to_global_cell_columns, expand_ranges, node_ids
from terrafold.operators.graphs import MAX_TASK_ROWS, NO_NODE, accumulate_paths
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.tiles import PaddedTile, map_padded
from terrafold.session import materialize
from terrafold.tasks import Output

PIECE_SCHEMA = (
    "piece long, level int, entry long, exit long, lowest_gate long, segments long, length_m double, "
    "x array<double>, y array<double>, z array<double>"
)
# Corners of a square, clockwise from the north-west, as (row, column). Side k runs from corner k to the next.
CORNERS = np.array([(0, 0), (0, 1), (1, 1), (1, 0)])
# Endpoints of each side, north-western corner first, so that adjacent squares order their shared side the same way.
SIDE_ENDS = np.array([(0, 1), (1, 2), (3, 2), (0, 3)])


class EdgeCrossings:
    """Points where lines cross square edges: the square's row and column, the side, and the fraction along it."""

    def __init__(self, rows: np.ndarray, cols: np.ndarray, sides: np.ndarray):
        self.rows = rows
        self.cols = cols
        self.sides = sides
        self.first, self.second = (
            (rows + CORNERS[corner, 0], cols + CORNERS[corner, 1])
            for corner in SIDE_ENDS[sides].T
        )
        self.share = np.zeros(len(sides))

    def joined(self, other: EdgeCrossings) -> EdgeCrossings:
        """Return these crossings concatenated with `other`."""
        combined = EdgeCrossings(
            np.r_[self.rows, other.rows],
            np.r_[self.cols, other.cols],
            np.r_[self.sides, other.sides],
        )
        combined.share = np.r_[self.share, other.share]
        return combined

    def blend(self, first_values: np.ndarray, second_values: np.ndarray) -> np.ndarray:
        """Linearly interpolate between the edge's endpoint values at each crossing."""
        return first_values + self.share * (second_values - first_values)

    def position(self) -> np.ndarray:
        """Return the fractional row and column of each crossing."""
        return self.blend(np.array(self.first), np.array(self.second))

    def gates(self, tile: PaddedTile, leaving: bool) -> np.ndarray:
        """Return gate IDs, which encode the edge and crossing direction and match between adjacent squares."""
        edge_id = (
            2 * grid.cell_id(**to_global_cell_columns(tile, *self.first))
            + self.sides % 2
        )
        return 2 * edge_id + (np.isin(self.sides, (1, 2)) == leaving)


# The levels, start crossings and end crossings of a batch of segments.
Segments = tuple[np.ndarray, EdgeCrossings, EdgeCrossings]


def get_square_corners(values: np.ndarray) -> np.ndarray:
    """Return the four corner values of each square in a tile. `values` must start at the tile's north-west cell."""
    return np.stack(
        [values[row : row + TILE_SIZE, col : col + TILE_SIZE] for row, col in CORNERS]
    )


def extract_contour_segments(values: np.ndarray) -> Segments:
    """Return the level, start and end of the segments at every integer level; each separates high from low corners."""
    corners = get_square_corners(values)
    min_level = np.floor(corners.min(axis=0))
    max_level = np.floor(corners.max(axis=0))
    rows, cols = np.nonzero(min_level < max_level)
    square_idx, levels = expand_ranges(min_level[rows, cols] + 1, max_level[rows, cols])
    is_high = corners[:, rows[square_idx], cols[square_idx]] >= levels
    # Going clockwise, a segment starts on a low-to-high side and ends on the next high-to-low side.
    side, level_idx = np.nonzero(~is_high & np.roll(is_high, -1, axis=0))
    second_high = is_high[(side + 2) % 4, level_idx]
    third_high = is_high[(side + 3) % 4, level_idx]
    sides = side, (side + 1 + second_high + (second_high & third_high)) % 4
    start, end = (
        EdgeCrossings(
            rows[square_idx[level_idx]], cols[square_idx[level_idx]], side_idx
        )
        for side_idx in sides
    )
    for crossings in (start, end):
        first_values = values[crossings.first]
        second_values = values[crossings.second]
        crossings.share = (levels[level_idx] - first_values) / (
            second_values - first_values
        )
    return levels[level_idx], start, end


def chain_segments(
    tile: PaddedTile,
    zoom: int,
    heights: np.ndarray,
    levels: np.ndarray,
    start: EdgeCrossings,
    end: EdgeCrossings,
) -> Output:
    """Chain a tile's directed segments into `PIECE_SCHEMA` rows, interpolating each vertex's z from `heights`."""
    if not len(levels):
        return
    entries = start.gates(tile, leaving=False)
    exits = end.gates(tile, leaving=True)
    gate_idx = np.unique(np.r_[entries, exits], return_inverse=True)[1].reshape(2, -1)
    # A segment's successor is the segment at the same level whose entry gate matches its exit gate.
    entry_keys, exit_keys = gate_idx + gate_idx.size * levels
    successor = graphs.break_cycles(graphs.find_successors(entry_keys, exit_keys)[0])
    position = graphs.accumulate_upstream(successor, np.ones(len(levels)))
    order = np.lexsort((position, graphs.find_terminal_nodes(successor)))
    first_idx = np.flatnonzero(position[order] == 1)
    last_idx = np.r_[first_idx[1:], len(order)] - 1

    def to_vertices(crossings: EdgeCrossings) -> np.ndarray:
        cells = to_global_cell_columns(tile, *crossings.position())
        x = grid.centre_x(cells["cell_col"], zoom)
        y = grid.centre_y(cells["cell_row"], zoom)
        return np.array(
            [x, y, crossings.blend(heights[crossings.first], heights[crossings.second])]
        )[:, order]

    deltas = end.position() - start.position()
    # A piece's vertices are the start points of its segments plus the end point of the last one.
    coordinates = np.insert(
        to_vertices(start), last_idx + 1, to_vertices(end)[:, last_idx], axis=1
    )
    split_idx = (first_idx + np.arange(len(first_idx)))[1:]
    yield {
        "piece": node_ids(tile, np.arange(len(first_idx))),
        "level": levels[order[first_idx]],
        "entry": entries[order[first_idx]],
        "exit": exits[order[last_idx]],
        "lowest_gate": np.minimum.reduceat(
            np.minimum(entries, exits)[order], first_idx
        ),
        "segments": last_idx - first_idx + 1,
        "length_m": np.add.reduceat(np.hypot(*deltas)[order], first_idx)
        * grid.cell_width(zoom),
        **{
            name: np.split(axis_values, split_idx)
            for name, axis_values in zip("xyz", coordinates)
        },
    }


def join_lines(pieces: DataFrame, max_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Stitch pieces into lines, adding line_id, first_vertex (offset in the line) and continues (has a successor)."""
    pieces = materialize(pieces)
    entries = pieces.select(
        "level", F.col("entry").alias("exit"), F.col("piece").alias("next")
    )
    links = pieces.join(
        force_sort_merge_join(entries), ["level", "exit"], "left"
    ).fillna({"next": NO_NODE})
    paths = accumulate_paths(
        links.withColumnsRenamed({"piece": "node", "segments": "weight"}), max_rows
    )
    stitched = pieces.join(
        force_sort_merge_join(
            paths.withColumnsRenamed({"node": "piece", "last": "line_id"})
        ),
        "piece",
    )
    order_columns = {
        "first_vertex": F.col("total") - F.col("segments"),
        "continues": F.col("next") != NO_NODE,
    }
    return materialize(
        stitched.withColumns(order_columns).drop("next", "total", "entry", "exit")
    )


def build_contour_pieces(
    tiles: DataFrame, zoom: int = BASE_ZOOM, max_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Trace contours at one-metre intervals and return their stitched pieces."""

    def trace_tile(tile: PaddedTile) -> Output:
        heights = tile.values[1:, 1:]
        return chain_segments(tile, zoom, heights, *extract_contour_segments(heights))

    return join_lines(map_padded(tiles, 1, trace_tile, PIECE_SCHEMA), max_rows)


def summarize_lines(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by line_id and level into segments, length_m, closed, min_x, max_y and lowest_gate."""
    return pieces.groupBy("line_id", "level").agg(
        F.sum("segments").alias("segments"),
        F.sum("length_m").alias("length_m"),
        bool_and("continues").alias("closed"),
        F.min(array_min("x")).alias("min_x"),
        F.max(array_max("y")).alias("max_y"),
        F.min("lowest_gate").alias("lowest_gate"),
    )


def extract_line_vertices(pieces: DataFrame) -> DataFrame:
    """Return line_id, level, vertex_no (zero-based), x, y and z per vertex. Closed lines end on their first vertex."""
    vertices = pieces.select(
        "*", posexplode(arrays_zip("x", "y", "z")).alias("place", "vertex")
    )
    not_duplicate = (F.col("place") > 0) | (F.col("first_vertex") == 0)
    vertex_no = (F.col("first_vertex") + F.col("place")).alias("vertex_no")
    return vertices.where(not_duplicate).select(
        "line_id", "level", vertex_no, "vertex.*"
    )
