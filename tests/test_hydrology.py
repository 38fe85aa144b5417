"""Test void interpolation, water surfaces and river profiles on synthetic terrain."""

import math

import numpy as np
import pytest

from terrafold.operators import graphs, voids, water
from tests.support import (
    CELL_M,
    HOME_COL,
    HOME_ROW,
    NORTH,
    WEST,
    Raster,
    assert_same_rows,
    frame,
    to_pandas,
)

# The graph operators' initial blocks have a boundary at this column and row, in the middle of a tile.
BLOCK_EDGE = 2048 * 100 - 128


@pytest.fixture(scope="module")
def valley() -> Raster:
    """Build a noisy, walled valley with a long flat canal, along a tile boundary and across two block boundaries."""
    rows, cols = np.mgrid[-8:8, :2500]
    dem = np.random.default_rng(0).integers(0, 3, rows.shape) + abs(rows) - cols // 100
    dem[[0, -1]] = dem[:, [0]] = 40
    dem[6:10, 1:900] = -9
    dem[7, 900:] = -10 - np.arange(1600) // 40
    dem[:, -3] = -5
    return Raster.of(dem, BLOCK_EDGE - 200, HOME_ROW * 256 - 8)


def test_void_wider_than_any_window_matches_exact_solution(spark):
    # Between two straight shores, with no tiles to the north or south, the solution is a linear ramp.
    ramp = np.broadcast_to(np.linspace(10, 30, 12 * 256), (256, 12 * 256))
    dem = np.where((ramp == 10) | (ramp == 30), ramp, np.nan)
    actual = to_pandas(voids.interpolate_voids(Raster.of(dem).frame(spark)))
    assert len(actual) == np.isnan(dem).sum()
    np.testing.assert_allclose(
        actual.z, ramp[0, actual.cell_col - HOME_COL * 256], rtol=2e-5
    )


def test_ponds_are_flat_and_rivers_slope_downstream(spark):
    rows, cols = np.mgrid[:200, :700]
    dem = 20 + cols / 200 + np.random.default_rng(0).uniform(0, 0.3, rows.shape)
    pond_mask = np.hypot(rows - 150, cols - 256) < 20
    field_mask = np.hypot(rows - 150, cols - 500) < 20
    river_mask = abs(rows - 50 - 10 * np.sin(cols / 60)) < 12
    dem[pond_mask | field_mask | river_mask] = dem[100, 100] = np.nan
    lidar_returns = [(256 + n, 150, 20.5 + n / 100, 9) for n in range(5)] + [
        (500 + n, 150, 22.5, 2) for n in range(5)
    ]
    points = [
        (WEST + (col + 0.5) * CELL_M, NORTH - (row + 0.5) * CELL_M, z, code)
        for col, row, z, code in lidar_returns
    ]
    points_df = frame(spark, points, "x double, y double, z double, class_code int")
    actual = to_pandas(
        water.compute_water_surfaces(Raster.of(dem).frame(spark), points_df)
    )
    assert actual.groupby("kind").size().to_dict() == {
        "pond": pond_mask.sum(),
        "river": river_mask.sum(),
    }
    assert set(actual[actual.kind == "pond"].z) == {20.52}
    profile = actual[actual.kind == "river"].groupby("cell_col").z.mean()
    assert (np.diff(profile) >= -1e-9).all() and np.diff(profile).max() < 0.02
    np.testing.assert_allclose(profile, 20 + np.arange(700) / 200, atol=0.4)


# River polylines with (column, row, bank elevation) vertices, ordered from upstream to downstream.
COURSES = {
    "U-bend": [[(20, 40, 20), (470, 40, 17.3), (470, 140, 16.7), (20, 140, 14)]],
    "S-bend": [
        [
            (20, 200, 20),
            (470, 200, 18.2),
            (470, 270, 17.9),
            (30, 270, 16.1),
            (30, 340, 15.8),
            (470, 340, 14),
        ]
    ],
    "confluence": [
        [(20, 400, 20), (330, 470, 17), (470, 470, 16)],
        [(20, 540, 18.5), (330, 470, 17), (470, 470, 16)],
    ],
    "island": [
        [(20, 600, 20), (90, 600, 19.5), (400, 600, 17.5), (470, 600, 17)],
        [
            (20, 600, 20),
            (90, 600, 19.5),
            (150, 655, 19.1),
            (340, 655, 17.9),
            (400, 600, 17.5),
        ],
    ],
}


def test_rivers_descend_monotonically_and_tasks_respect_row_limit(spark, largest_group):
    def densify(line: list[tuple]) -> np.ndarray:
        return np.vstack(
            [
                np.linspace(a, b, int(math.dist(a[:2], b[:2])) // 4)
                for a, b in zip(line, line[1:])
            ]
        )

    centre_lines = [
        (name, densify(line)) for name, lines in COURSES.items() for line in lines
    ]
    rows, cols = np.ogrid[:700, :500]
    dem = np.zeros((700, 500))
    min_dist_sq = np.full((700, 500), np.inf)
    for col, row, bank_z in np.vstack([line for _, line in centre_lines]):
        dist_sq = (cols - col) ** 2 + (rows - row) ** 2
        dem[dist_sq < min_dist_sq], min_dist_sq = bank_z, np.minimum(
            min_dist_sq, dist_sq
        )
    dem[min_dist_sq < 64] = np.nan

    max_group_size = largest_group(graphs)
    empty_points_df = frame(spark, [], "x double, y double, z double, class_code int")
    actual = to_pandas(
        water.compute_water_surfaces(
            Raster.of(dem).frame(spark), empty_points_df, max_rows=30
        )
    )
    assert (
        len(actual) == (min_dist_sq < 64).sum()
        and set(actual.kind) == {"river"}
        and max_group_size.value <= 30
    )
    dem[actual.cell_row - HOME_ROW * 256, actual.cell_col - HOME_COL * 256] = actual.z
    for name, line in centre_lines:
        surface = dem[line[:, 1].round().astype(int), line[:, 0].round().astype(int)]
        assert np.diff(surface).max() <= 1e-9, name
        np.testing.assert_allclose(surface, line[:, 2], atol=0.5, err_msg=name)


def test_straight_river_profile_follows_lidar_returns(spark):
    dem = np.tile(20 + np.arange(480) / 100, (30, 1))
    dem[10:20] = np.nan
    points = [
        (WEST + (col + 0.5) * CELL_M, NORTH - 15 * CELL_M, 19 + col / 100, 9)
        for col in range(480)
    ]
    points_df = frame(spark, points, "x double, y double, z double, class_code int")
    actual = water.compute_river_profiles(Raster.of(dem).frame(spark), points_df)
    expected = [
        (24 * n, 19.11 + 0.24 * n, 19.11 + 0.24 * max(n - 1, 0), 240 * CELL_M**2, 0.89)
        for n in range(20)
    ]
    assert_same_rows(
        actual.select(
            "steps_to_outlet", "upper_z", "lower_z", "area_m2", "freeboard_m"
        ),
        expected,
    )
