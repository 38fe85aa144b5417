"""Simplify an elevation layer to a triangle mesh with a bounded vertical error.

Each tile is meshed together with the first row and column of its neighbours using greedy insertion (Garland
and Heckbert 1995): add the cell with the largest error in each triangle until all are within tolerance.
Vertices on a shared tile boundary depend only on that boundary, so both tiles agree and the mesh has no cracks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from terrafold.kernels import delaunay
from terrafold.kernels.arrays import to_global_cell_columns
from terrafold.operators.tiles import PaddedTile, map_padded
from terrafold.tasks import Output

_ROUNDING_M = 1e-9


def simplify(tiles: DataFrame, max_error_m: float) -> DataFrame:
    """Return triangles within `max_error_m` of all cells, with vertices at data cells (a_col, a_row to c_col, c_row)."""

    def mesh_tile(tile: PaddedTile) -> Output:
        heights = tile.values[1:, 1:]
        is_vertex = _compute_convex_hull(~np.isnan(heights))
        for boundary in (np.s_[0], np.s_[-1], np.s_[:, 0], np.s_[:, -1]):
            is_vertex[boundary] = _simplify_line(
                heights[boundary], max_error_m - 2 * _ROUNDING_M
            )
        while True:
            rows, cols = np.nonzero(is_vertex)
            triangles = delaunay.triangulate(cols, rows)[0]
            cell_indices, mesh_z, triangle_ids = delaunay.rasterize(
                cols * 1.0, rows * 1.0, heights[is_vertex], triangles, len(heights)
            )
            errors = np.abs(
                mesh_z - np.where(is_vertex, np.nan, heights).ravel()[cell_indices]
            )
            violations = np.flatnonzero(errors > max_error_m - _ROUNDING_M)
            if not len(violations):
                break
            violations = violations[np.argsort(-errors[violations], kind="stable")]
            worst_per_triangle = violations[
                np.unique(triangle_ids[violations], return_index=True)[1]
            ]
            is_vertex.flat[cell_indices[worst_per_triangle]] = True
        cells = to_global_cell_columns(tile, rows, cols)
        yield {
            f"{name}_{axis}": cells[f"cell_{axis}"][vertex_indices]
            for name, vertex_indices in zip("abc", triangles.T)
            for axis in ("col", "row")
        }

    return map_padded(
        tiles,
        1,
        mesh_tile,
        "a_col long, a_row long, b_col long, b_row long, c_col long, c_row long",
    )


def _compute_convex_hull(is_data: np.ndarray) -> np.ndarray:
    """Return a mask of the convex hull vertices of the data cells."""
    is_vertex = np.zeros(is_data.shape, bool)
    data_rows = np.flatnonzero(is_data.any(axis=1))
    for side in (np.s_[:, :], np.s_[:, ::-1]):
        rows = data_rows
        cols = is_data[side][data_rows].argmax(axis=1)
        while (
            len(rows) > 2
            and (
                non_convex := np.flatnonzero(
                    np.diff(np.diff(cols) / np.diff(rows)) <= 0
                )
                + 1
            ).size
        ):
            rows = np.delete(rows, non_convex)
            cols = np.delete(cols, non_convex)
        is_vertex[side][rows, cols] = True
    return is_vertex


def _simplify_line(heights: np.ndarray, max_error_m: float) -> np.ndarray:
    """Return a mask of vertices whose linear interpolation is within `max_error_m` of every data cell on the line."""
    is_vertex = np.zeros(len(heights), bool)
    data_indices = np.flatnonzero(~np.isnan(heights))
    is_vertex[data_indices[:1]] = is_vertex[data_indices[-1:]] = True
    while len(data_indices):
        errors = np.abs(
            np.interp(data_indices, np.flatnonzero(is_vertex), heights[is_vertex])
            - heights[data_indices]
        )
        if not errors.max() > max_error_m:
            break
        is_vertex[data_indices[errors.argmax()]] = True
    return is_vertex
