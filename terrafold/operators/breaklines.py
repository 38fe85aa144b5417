"""Extract dike crest and toe breaklines using only an elevation layer.

A dike is an elongated rise with a half-width below `_BASE_RADIUS` cells. Its *relief* is the height removed by a
morphological opening of that radius (a top-hat transform). Toes are the low-relief contour around it. The crest is
the ridge line, where the slope in the direction of strongest curvature changes sign.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from terrafold.functions.grid import BASE_ZOOM, cell_width
from terrafold.kernels import filters
from terrafold.operators import contours
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.tiles import PaddedTile, map_padded
from terrafold.tasks import Output

_CREST, _TOE = 0, 1
_SMOOTHING_RADIUS = 3
_BASE_RADIUS = 32
_TOE_RADIUS = 24
# A crest is nearly level along its length. Steeper ridges are just ripples running down the side slope.
_MAX_CREST_GRADIENT = 0.15
_HALO_CELLS = 2 * _SMOOTHING_RADIUS + 2 * _BASE_RADIUS + _TOE_RADIUS + 1


def extract_dike_breaklines(
    tiles: DataFrame,
    min_height_m: float = 1.5,
    toe_height_m: float = 0.4,
    min_length_m: float = 30.0,
) -> DataFrame:
    """Return the breakline vertices: line_id, kind (crest or toe), the line's length_m, vertex_no, x, y and z."""

    def trace_tile(tile: PaddedTile) -> Output:
        smoothed = filters.moving_mean(
            filters.moving_mean(tile.values, _SMOOTHING_RADIUS), _SMOOTHING_RADIUS
        )
        relief = smoothed - filters.morphological_opening(smoothed, _BASE_RADIUS)
        on_dike = relief >= min_height_m
        near_dike = filters.moving(np.logical_or, on_dike, _TOE_RADIUS, False)
        # Scale and clip the relief so that the toe is the only integer contour level.
        toe_field = np.where(near_dike, np.clip(relief / toe_height_m, 0, 1.5), np.nan)
        tile_slice = np.s_[_HALO_CELLS:, _HALO_CELLS:]
        heights = np.where(np.isnan(tile.values), smoothed, tile.values)[tile_slice]
        yield from contours.chain_segments(
            tile,
            BASE_ZOOM,
            heights,
            *_extract_segments(
                toe_field[tile_slice], _compute_ridge_field(smoothed, on_dike)
            ),
        )

    pieces = contours.join_lines(
        map_padded(tiles, _HALO_CELLS, trace_tile, contours.PIECE_SCHEMA)
    )
    # Crests are undirected, so each is traced both ways. Deduplicate by keeping the one whose lowest_gate is even.
    is_canonical = (col("level") == _TOE) | (col("lowest_gate") % 2 == 0)
    lines = contours.summarize_lines(pieces).where(
        is_canonical & (col("length_m") >= min_length_m)
    )
    kind = when(col("level") == _CREST, "crest").otherwise("toe").alias("kind")
    vertices = contours.extract_line_vertices(pieces).join(
        force_sort_merge_join(lines.select("line_id", "length_m")), "line_id"
    )
    return vertices.select("line_id", kind, "length_m", "vertex_no", "x", "y", "z")


def _compute_ridge_field(smoothed: np.ndarray, on_dike: np.ndarray) -> np.ndarray:
    """Compute each cell's cross-ridge bearing and the slope along that bearing, starting at the tile origin."""
    dy, dx = np.gradient(smoothed)
    (dyy, dxy), dxx = np.gradient(dy), np.gradient(dx, axis=1)
    bearing = np.arctan2(-2 * dxy, dyy - dxx) / 2
    cross_slope = dx * np.cos(bearing) + dy * np.sin(bearing)
    along_slope = dy * np.cos(bearing) - dx * np.sin(bearing)
    is_level = np.abs(along_slope) <= _MAX_CREST_GRADIENT * cell_width(BASE_ZOOM)
    slope = np.where(on_dike & is_level & (dyy + dxx < 0), cross_slope, np.nan)
    return np.array([bearing, slope])[:, _HALO_CELLS:, _HALO_CELLS:]


def _extract_segments(
    toe_field: np.ndarray, ridge_field: np.ndarray
) -> contours.Segments:
    """Extract the toe and crest segments. Crest segments are emitted in both directions."""
    bearing, slope = ridge_field
    rows, cols = np.nonzero(~np.isnan(contours.get_square_corners(slope).sum(axis=0)))

    def find_crossings(
        squares: np.ndarray, sides: np.ndarray
    ) -> tuple[contours.EdgeCrossings, np.ndarray]:
        crossings = contours.EdgeCrossings(rows[squares], cols[squares], sides)
        # Bearings are only defined modulo 180 degrees, so flip the second cell's where needed to match the first's.
        is_flipped = np.cos(bearing[crossings.first] - bearing[crossings.second]) < 0
        first_slope = slope[crossings.first]
        second_slope = slope[crossings.second]
        span = np.abs(first_slope) + np.abs(second_slope)
        crossings.share = np.divide(
            np.abs(first_slope), span, out=np.full(len(span), 0.5), where=span > 0
        )
        return crossings, ((first_slope > 0) != (second_slope > 0)) != is_flipped

    all_squares = np.arange(len(rows))
    is_crossed = np.stack(
        [find_crossings(all_squares, np.full(len(rows), side))[1] for side in range(4)],
        axis=1,
    )
    squares, sides = np.nonzero(
        is_crossed & (is_crossed.sum(axis=1, keepdims=True) == 2)
    )
    start = find_crossings(squares, sides)[0]
    end = find_crossings(squares, sides.reshape(-1, 2)[:, ::-1].ravel())[0]
    toe_levels, toe_start, toe_end = contours.extract_contour_segments(toe_field)
    return (
        np.r_[np.full(len(squares), _CREST), toe_levels],
        start.joined(toe_start),
        end.joined(toe_end),
    )
