"""Viewsheds and lines of sight, checked against a brute-force traversal of every line."""

import itertools
from functools import cache

import numpy as np
import pandas as pd
import pytest

from terrafold.operators import horizon
from terrafold.plans.viewshed import (
    DEFAULT_VIEWPOINT,
    Viewpoint,
    compute_viewshed_tiles,
)
from tests.support import (
    HOME_COL,
    HOME_ROW,
    HALF_WORLD_M,
    Raster,
    assert_same_tiles,
    frame,
    to_pandas,
)

COL, ROW = HOME_COL * 256, HOME_ROW * 256
CELL_KEY = ["cell_col", "cell_row"]
# Error tolerance for the unlimited-range viewshed, as a fraction of the truly visible cells.
RAY_ERROR = 0.01


def test_wall_occludes_exactly_the_cells_behind_it(spark):
    elevations = np.zeros((300, 700))
    elevations[:, 255] = 5
    viewshed_df = horizon.viewshed(
        Raster.of(elevations).frame(spark),
        [horizon.Observer(COL + 100, ROW + 256, 1.5)],
    )
    assert_same_tiles(
        viewshed_df, Raster.of(np.broadcast_to(np.arange(700) <= 255, elevations.shape))
    )


def test_multi_observer_viewshed_is_union_of_individual_viewsheds(spark):
    elevations = np.zeros((40, 300))
    elevations[:, [100, 200]] = 5
    viewshed_df = horizon.viewshed(
        Raster.of(elevations).frame(spark),
        [horizon.Observer(COL + col, ROW + 9, 1.5) for col in (5, 290)],
    )
    assert_same_tiles(
        viewshed_df,
        Raster.of(np.broadcast_to(abs(np.arange(300) - 150) >= 50, elevations.shape)),
    )


def test_viewpoint_outside_data_coverage_raises(spark):
    with pytest.raises(ValueError, match="nodata"):
        compute_viewshed_tiles(
            Raster.of(np.ones((2, 2))).frame(spark), [DEFAULT_VIEWPOINT]
        )
    with pytest.raises(ValueError, match="no_tile"):
        compute_viewshed_tiles(
            Raster.of(np.ones((256, 256))).frame(spark),
            [DEFAULT_VIEWPOINT, Viewpoint(5, 52)],
        )
