"""Moving-window filters on a grid with NaN for nodata. The shape is preserved; windows are truncated at the edges."""

from __future__ import annotations

import numpy as np


def moving(
    reducer: np.ufunc, values: np.ndarray, radius: int, fill_value: float
) -> np.ndarray:
    """Reduce the square window around each cell, in an order that does not depend on the cell's position."""
    width = 2 * radius + 1
    for _ in range(2):
        num_rows = len(values)
        partials = np.pad(
            values, ((radius, radius), (0, 0)), constant_values=fill_value
        )
        start = 0
        values = None
        # Combine partial aggregates of 1, 2, 4, ... cells according to the set bits of the window width.
        for length in (1 << bit for bit in range(width.bit_length())):
            if width & length:
                part = partials[start : start + num_rows]
                start = start + length
                values = part if values is None else reducer(values, part)
            partials = reducer(partials[:-length], partials[length:])
        values = values.T
    return values


def moving_mean(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the mean of the valid cells in each square window; NaN where less than half of the window is valid."""
    is_valid = ~np.isnan(values)
    total, count = (
        moving(np.add, part, radius, 0.0)
        for part in (np.where(is_valid, values, 0.0), is_valid * 1.0)
    )
    return np.divide(
        total,
        count,
        out=np.full(values.shape, np.nan),
        where=2 * count > (2 * radius + 1) ** 2,
    )


def morphological_opening(values: np.ndarray, radius: int) -> np.ndarray:
    """Apply erosion followed by dilation to remove peaks narrower than the square window."""
    return moving(np.fmax, moving(np.fmin, values, radius, np.nan), radius, np.nan)
