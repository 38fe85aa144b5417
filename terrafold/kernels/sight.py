"""Exact line-of-sight calculations over a grid.

A line from an observer to a target n steps away along its major axis samples the terrain at steps 1 to n - 1,
interpolating linearly between the two cells that straddle it. Its *horizon* is the maximum slope (rise per step)
of those samples. The target is visible if its own slope is at least the horizon. A sample that depends on a nodata
cell does not block the line, but marks it as *uncertain*.
"""

from __future__ import annotations

import numpy as np

# Terrain must be this far above a line to block it, so rounding errors cannot occlude flat ground.
GRAZING_TOLERANCE_M = 1e-9
_TARGETS_PER_CHUNK = 4096


def horizons(
    heights: np.ndarray, target_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the horizon and uncertainty flag of the line of sight to each cell in `target_mask`.

    `heights` is a square grid of heights relative to the observer at its centre. The eight octants are symmetric,
    so they share one set of sample positions. Within an octant, a target is u steps along the major axis and v
    along the minor axis. Targets are sorted by u, so those beyond a given step form a suffix of the list.
    """
    radius = len(heights) // 2

    def octants(grid: np.ndarray) -> list[np.ndarray]:
        quadrants = [
            grid[radius::row_step, radius::col_step]
            for row_step in (1, -1)
            for col_step in (1, -1)
        ]
        return quadrants + [quadrant.T for quadrant in quadrants]

    slopes = (np.stack(octants(heights), axis=-1) - GRAZING_TOLERANCE_M) / np.arange(
        radius + 1
    ).clip(1)[:, None, None]
    # Pad each row with a trailing 0 for samples that hit a cell centre and need no interpolation.
    deltas = np.pad(np.diff(slopes, axis=1), ((0, 0), (0, 1), (0, 0)))
    has_nodata = np.tril(np.isnan(slopes).any(axis=2)).any(axis=1)
    all_u, all_v = np.nonzero(np.tril(np.any(octants(target_mask), axis=0)))
    horizon = np.full(heights.shape, -np.inf)
    uncertain = np.zeros(heights.shape, bool)
    for start in range(0, len(all_u), _TARGETS_PER_CHUNK):
        u = all_u[start : start + _TARGETS_PER_CHUNK]
        v = all_v[start : start + _TARGETS_PER_CHUNK]
        max_slopes = np.full((len(u), 8), -np.inf)
        hit_nodata = np.zeros((len(u), 8), bool)
        for step, first_active in enumerate(
            np.searchsorted(u, np.arange(1, u[-1]), side="right"), 1
        ):
            position = v[first_active:] * float(step) / u[first_active:]
            cell = position.astype(int)
            position -= cell
            samples = deltas[step].take(np.where(position, cell, radius), axis=0)
            samples *= position[:, None]
            samples += slopes[step].take(cell, axis=0)
            np.fmax(max_slopes[first_active:], samples, out=max_slopes[first_active:])
            if has_nodata[step]:
                hit_nodata[first_active:] |= np.isnan(samples)
        for octant, (horizon_view, uncertain_view) in enumerate(
            zip(octants(horizon), octants(uncertain))
        ):
            horizon_view[u, v], uncertain_view[u, v] = (
                max_slopes[:, octant],
                hit_nodata[:, octant],
            )
    return horizon, uncertain


def partial_horizons(
    terrain: np.ndarray,
    observer: np.ndarray,
    offset: np.ndarray,
    observer_z: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the horizon and valid sample count that one tile contributes to each line of sight.

    `terrain` is indexed by (major, minor) axis, with one extra cell at the end of the minor axis. `observer`
    (relative to the tile) and `offset` (from observer to target) are pairs of arrays in the same axis order. A
    sample belongs to the tile that contains the first of its two cells.
    """
    size = len(terrain)
    length = np.abs(offset[0])[:, None]
    step = (np.arange(size) - observer[0][:, None]) * np.sign(offset[0])[:, None]
    cell, remainder = np.divmod(step * offset[1][:, None], length)
    cell += observer[1][:, None]
    is_valid = (step > 0) & (step < length) & (cell >= 0) & (cell < size)
    cell = cell.clip(0, size - 1)
    z0 = terrain[np.arange(size), cell]
    z1 = terrain[np.arange(size), cell + (remainder > 0)]
    slopes = (
        z0
        + (z1 - z0) * (remainder / length)
        - observer_z[:, None]
        - GRAZING_TOLERANCE_M
    ) / step.clip(1)
    is_valid &= ~np.isnan(slopes)
    return slopes.max(axis=1, where=is_valid, initial=-np.inf), is_valid.sum(axis=1)
