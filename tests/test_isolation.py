"""Isolated point detection: correctness against a brute-force reference, and pruning of join candidates."""

import numpy as np
import pandas as pd
import pytest

from terrafold import session, tasks
from terrafold.operators import neighbours
from terrafold.operators.skew import SkewedKeys
from tests.support import assert_same_rows, frame

POINTS_SCHEMA = "point_id long, x double, y double, z double"


def assert_exactly_isolated(
    spark, coords: np.ndarray, radius_m: float = 6.0, min_neighbours: int = 3
) -> None:
    points_pdf = pd.DataFrame(coords, columns=list("xyz")).reset_index(names="point_id")
    isolated_df = neighbours.find_isolated_points(
        spark.createDataFrame(points_pdf), radius_m, min_neighbours
    )
    points_pdf.insert(
        1,
        "neighbours",
        [
            (((coords - point) ** 2).sum(axis=1) <= radius_m**2).sum() - 1
            for point in coords
        ],
    )
    assert_same_rows(isolated_df, points_pdf[points_pdf.neighbours < min_neighbours])


def test_sparse_cloud_yields_few_join_candidates(spark, calls):
    candidate_dfs = calls(SkewedKeys, "replicate")
    assert_exactly_isolated(
        spark, np.random.default_rng(0).uniform((-50, -50, 9), (50, 50, 10), (2000, 3))
    )
    assert candidate_dfs[0].count() < 200


@pytest.mark.parametrize(
    ("radius_m", "min_neighbours"), [(6.0, 3), (2.5, 1), (9.0, 7), (6.0, 0)]
)
def test_neighbours_are_counted_across_spatial_partitions(
    spark, radius_m, min_neighbours
):
    coords = np.random.default_rng(1).uniform(-35, 35, (1200, 3)).round()
    assert_exactly_isolated(spark, coords, radius_m, min_neighbours)


def test_dense_cluster_yields_few_candidates_despite_many_salt_buckets(
    spark, calls, monkeypatch
):
    monkeypatch.setattr(neighbours, "_POINTS_PER_SHARE", 50)
    coords = np.random.default_rng(2).uniform(11, 12, (2000, 3))
    coords[:40, 2], coords[40:43, 2] = 48, 72
    candidate_dfs = calls(SkewedKeys, "replicate")
    assert_exactly_isolated(spark, coords)
    assert_same_rows(
        candidate_dfs[0].groupBy("point_id").count(), [(40, 40), (41, 40), (42, 40)]
    )


def test_sort_task_count_scales_with_point_count(spark, calls, monkeypatch):
    num_tasks = session.task_count(spark) + 2
    monkeypatch.setattr(session, "TASK_BYTES", 10 * neighbours._SORTED_POINT_BYTES)
    task_counts = calls(tasks, "task_count")
    assert_exactly_isolated(
        spark, np.random.default_rng(3).uniform(0, 30, (10 * num_tasks, 3))
    )
    assert task_counts == [num_tasks]


def test_isolation_handles_nulls_duplicates_extreme_values_and_empty_input(spark):
    null_ids = [(None, 0, 0, 0), (None, 1, 0, 0)]
    duplicates = [
        (1, 100, 0, 0),
        (1, 101, 0, 0),
        (2, 200, 0, 0),
        (2, 200, 0, 0),
        (3, 203, 0, 0),
    ]
    null_coords = [(4, None, 0, 0), (5, 0, None, 0), (6, 0, 0, None)] * 4
    outliers = [(7 + n, 0, 0, 1e300 * 2**n) for n in range(4)]
    isolated_df = neighbours.find_isolated_points(
        frame(spark, null_ids + duplicates + null_coords + outliers, POINTS_SCHEMA),
        6.0,
        3,
    )
    counts = [
        (row.point_id, row.neighbours)
        for row in isolated_df.orderBy("x", "z").collect()
    ]
    assert counts == [
        (None, 1),
        (7, 0),
        (8, 0),
        (9, 0),
        (10, 0),
        (None, 1),
        (1, 1),
        (1, 1),
        (3, 2),
    ]
    assert (
        neighbours.find_isolated_points(
            frame(spark, [], POINTS_SCHEMA), 6.0, 3
        ).collect()
        == []
    )
