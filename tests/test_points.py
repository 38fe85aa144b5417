"""Clusters, flight lines, estimates, samples and the point store."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from terrafold.operators import neighbours, points
from terrafold.sources.tables import read_table
from tests.support import assert_same_rows, frame


def test_neighbour_count_includes_coincident_points_and_points_at_exact_radius(spark):
    coords = (
        [(0, 0, 0)] * 3
        + [(100, 0, 0)] * 4
        + [(200, 0, 0), (206, 0, 0), (200, -6, 0), (200, 0, 6), (0, 0, 1e300)]
    )
    rows = [(n, *map(float, point)) for n, point in enumerate(coords)]
    points_df = frame(spark, rows, "point_id long, x double, y double, z double")
    isolated_df = neighbours.find_isolated_points(
        points_df, radius_m=6.0, min_neighbours=3
    ).select("point_id", "neighbours")
    assert_same_rows(
        isolated_df, [(0, 2), (1, 2), (2, 2), (8, 1), (9, 1), (10, 1), (11, 0)]
    )
