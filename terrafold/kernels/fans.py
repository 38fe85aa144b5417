"""Viewshed ray casting from an observer across one tile.

Within an octant, u counts steps along the major axis and v cells along the minor one, with 0 <= v <= u.
Ray j of *density* d has v = u * j / 2^d. Slopes ("rises") are measured from the observer, in metres per step.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from terrafold.functions.grid import TILE_SIZE
from terrafold.kernels.sight import GRAZING_TOLERANCE_M

RAYS_PER_CELL = 2
# Each octant is (whether columns are the major axis, major axis sign, minor axis sign).
OCTANTS = tuple(itertools.product((False, True), (1, -1), (1, -1)))


def iter_ray_fans(
    heights: np.ndarray, top: int, left: int, min_density: int
) -> Iterator[RayFan]:
    """Yield the fans that intersect a padded tile. Its `heights` and origin (`top`, `left`) are observer-relative."""
    rows = top + np.arange(TILE_SIZE)
    cols = left + np.arange(TILE_SIZE)
    for octant, (cols_are_major, u_sign, v_sign) in enumerate(OCTANTS):
        major, minor = (cols, rows) if cols_are_major else (rows, cols)
        u = u_sign * major[::u_sign]
        v = v_sign * minor[::v_sign]
        if u[-1] >= max(v[0], 1) and v[-1] >= 0:
            yield RayFan(octant, heights, u[u > 0], v, min_density)


def blend(start: np.ndarray, end: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Linearly interpolate between two rays' horizons, falling back to the nearest ray if either is not finite."""
    with np.errstate(invalid="ignore"):
        interpolated = start + fraction * (end - start)
    return np.where(
        np.isfinite(interpolated), interpolated, np.where(fraction <= 0.5, start, end)
    )


def may_reach_horizon(slope: float, horizons: np.ndarray) -> bool:
    """Return False only if `slope` is below every `blend` of the horizons, allowing for rounding error."""
    return not slope < (horizons - 1e-12 * np.abs(horizons).max()).min()


class RayFan:
    """The rays of one octant within one tile, whose cell coordinates are given by `u` and `v`."""

    def __init__(
        self,
        octant: int,
        heights: np.ndarray,
        u: np.ndarray,
        v: np.ndarray,
        min_density: int,
    ):
        self.octant, self.u, self.v = octant, u, v
        self.density = max(min_density, int(RAYS_PER_CELL * u[-1] - 1).bit_length())
        max_ray = 1 << self.density
        self.rays = np.arange(
            max(v[0] - 1, 0) * max_ray // u[-1],
            min((v[-1] + 1) * max_ray // u[0], max_ray) + 1,
        )
        self._collar = (len(heights) - TILE_SIZE) // 2
        self._heights = np.ascontiguousarray(self._turned(heights))
        self._positions = u[:, None] * (self.rays / max_ray)

    def cells(self, grid: np.ndarray) -> np.ndarray:
        """Return a view of an unpadded tile grid, indexed by u and v."""
        return self._turned(grid)[-len(self.u) :]

    def peak(self) -> float:
        """Return the maximum slope from the observer to the tile's cells, excluding the halo."""
        interior = self._heights[
            self._collar : -self._collar, self._collar : -self._collar
        ][-len(self.u) :]
        return np.fmax.reduce(
            np.fmax.reduce(interior, axis=1) / self.u, initial=-np.inf
        )

    def inner_rises(self) -> np.ndarray:
        """Return each ray's maximum slope over the terrain between this tile's cell centres."""
        return self._ray_rises(
            (self._positions >= self.v[0]) & (self._positions <= self.v[-1])
        ).max(axis=0)

    def seam_rises(self) -> np.ndarray:
        """Return each ray's maximum slope over the seam between this tile's first cell centres and its neighbour's."""
        step, ray = np.nonzero(
            (self._positions > self.v[0] - 1) & (self._positions < self.v[0])
        )
        slopes = np.full(len(self.rays), -np.inf)
        np.fmax.at(slopes, ray, self._rises(self.u[step], self._positions[step, ray]))
        return slopes

    def visible(self, incoming_horizons: np.ndarray) -> np.ndarray:
        """Return a (u, v) mask of this octant's cells at or above the horizon, given each ray's horizon on entry.

        Terrain just in front of a cell decides most borderline cases, so the last steps (one halo width) are sampled
        on the cell's exact line of sight. Only the horizon before them is interpolated between the two nearest rays.
        """
        u, halo = self.u[:, None], self._collar
        slopes = self._ray_rises(self._positions < self.v[-1] + 1)
        horizons = np.maximum.accumulate(
            np.vstack([incoming_horizons, slopes[:-1]]), axis=0
        )
        horizon = self._between_rays(
            horizons, steps=np.maximum(np.arange(len(u)) - halo, 0)
        )
        cell_slopes = self._heights[halo:-halo, halo:-halo][-len(u) :] / u
        visible = (self.v >= 0) & (self.v <= u) & (cell_slopes >= horizon)
        # Further samples can only raise the horizon, so evaluate them only for cells that are still visible.
        for offset in range(1, halo + 1):
            rows, cols = np.nonzero(visible & (u > offset))
            step = self.u[rows] - offset
            visible[rows, cols] = ~(
                self._rises(step, self.v[cols] * step / self.u[rows])
                > cell_slopes[rows, cols]
            )
        return visible

    def _turned(self, grid: np.ndarray) -> np.ndarray:
        cols_are_major, u_sign, v_sign = OCTANTS[self.octant]
        return (grid.T if cols_are_major else grid)[::u_sign, ::v_sign]

    def _rises(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Return the slope to the terrain at integer `u` and fractional `v`; NaN where interpolation uses nodata."""
        width = len(self._heights)
        row = u - self.u[-1] + width - 1 - self._collar
        col = v - (self.v[0] - self._collar)
        return (
            np.interp(
                row * width + col, np.arange(width * width), self._heights.ravel()
            )
            - GRAZING_TOLERANCE_M
        ) / u

    def _ray_rises(self, sample_mask: np.ndarray) -> np.ndarray:
        slopes = self._rises(self.u[:, None], self._positions)
        return np.where(
            sample_mask & (self._positions > self.v[0] - 1) & ~np.isnan(slopes),
            slopes,
            -np.inf,
        )

    def _between_rays(self, horizons: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Interpolate each cell's horizon at the given step between its two adjacent rays, using `blend`."""
        last_ray = len(self.rays) - 1
        position = np.clip(
            self.v * 2.0**self.density / self.u[:, None] - self.rays[0], 0, last_ray
        )
        ray = position.astype(int)
        start, end = (
            horizons[steps[:, None], index]
            for index in (ray, np.minimum(ray + 1, last_ray))
        )
        return blend(start, end, position - ray)
