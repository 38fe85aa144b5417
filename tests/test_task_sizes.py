"""Limiting disk and memory usage on large layers: small shuffles, and task counts that scale with input size."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from terrafold import session, tasks
from terrafold.functions.grid import TILE_BYTES, cell_id
from terrafold.kernels import fans
from terrafold.operators import (
    distances,
    flow,
    horizon,
    lookouts,
    sightlines,
    siting,
    terrain,
)
from terrafold.sources import las
from tests.support import NORTH, TILE_M, WEST, Raster, make_las_bytes


@pytest.fixture
def many(spark, monkeypatch) -> int:
    """Limit each task to one tile and return a tile count above the session's default task count."""
    monkeypatch.setattr(session, "TASK_BYTES", TILE_BYTES)
    return session.task_count(spark) + 2


@pytest.fixture
def dealt(spark, calls) -> list:
    """Capture the DataFrames repartitioned before a catalog write; those with a z_index hold finished tiles."""
    return calls(type(spark.range(0)), "repartitionById")


def make_survey_points(num_tiles: int, points_per_tile: int = 100) -> pd.DataFrame:
    east, south, z = (
        np.random.default_rng(0)
        .uniform(0, [num_tiles * TILE_M, TILE_M, 9], (num_tiles * points_per_tile, 3))
        .T
    )
    return pd.DataFrame({"point_id": 0, "x": WEST + east, "y": NORTH - south, "z": z})


def test_occluded_tiles_are_marked_hidden_without_being_shuffled(spark, calls):
    elevations = np.zeros((256, 5 * 256))
    elevations[:, 20], elevations[128, 1200], elevations[7, 600] = 50, 9000, np.nan
    elevations[[0, -1], :20] = 50
    shuffled_dfs = calls(tasks, "spread")
    viewshed_df = horizon.viewshed(
        Raster.of(elevations, 0, 0).frame(spark), [horizon.Observer(10, 128, 2.0)]
    )
    visibility = np.hstack(
        [tile for _, tile in sorted(Raster.collect(viewshed_df).tiles.items())]
    )
    assert (np.argwhere(visibility[:, 21:] == 1) + (0, 21)).tolist() == [[128, 1200]]
    assert np.argwhere(np.isnan(visibility)).tolist() == [[7, 600]]
    (fragments_df,) = (df for df in shuffled_dfs if "cells" in df.columns)
    assert {row.tile_col for row in fragments_df.select("tile_col").collect()} == {0, 4}


def test_change_volume_partition_count_scales_with_layer_size(spark, many):
    old_df, new_df = (
        Raster.of(np.full((1, 256 * many), z), 0, 0).frame(spark) for z in (1.0, 3.0)
    )
    changes_df = terrain.compute_change_volumes(old_df, new_df, 0.3)
    assert changes_df.rdd.getNumPartitions() == 2 * many
    assert [(row.raised_cells, row.mean_change) for row in changes_df.collect()] == [
        (256, 2)
    ] * many


def test_block_search_allocates_single_grid():
    river_mask = np.zeros((258, 258), bool)
    river_mask[9, 1:-1] = True
    tiles = pa.table(
        {
            "tile_col": [0, 15],
            "tile_row": [0, 15],
            "area": [np.packbits(river_mask).tobytes()] * 2,
        }
    )
    outlet = pa.table({"cell": [cell_id(0, 8)], "steps": [0]})
    tracemalloc.start()
    try:
        near_tile, far_tile = distances._search_block(
            None, tasks.Rows(tiles), tasks.Rows(outlet)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        near_tile["steps"].tolist() == [0, 255]
        and far_tile["steps"].tolist() == [distances.UNREACHED] * 2
    )
    assert peak_bytes < 5 * (16 * 256) ** 2


def test_cells_below_horizon_skip_line_of_sight_checks(calls):
    elevations = np.zeros((272, 272))
    elevations[100, 100] = 5000
    (fan,), samples = fans.iter_ray_fans(
        elevations, 256, 1024, horizon.MIN_DENSITY
    ), calls(fans.RayFan, "_rises")
    assert np.argwhere(fan.visible(np.ones(len(fan.rays)))).tolist() == [[92, 92]]
    assert [rises.size for rises in samples[1:]] == [1] * 8


def test_flow_accumulation_task_count_scales_with_layer_size(spark, many, calls):
    task_counts = calls(tasks, "task_count")
    accumulation_df = flow.compute_flow_accumulation(
        Raster.of(np.arange(256.0 * many)[None], 0, 0).frame(spark)
    )
    assert len(task_counts) == 5 and min(task_counts) >= many
    assert sorted(accumulation_df.collect()) == [
        (col, 0, 256 * many - col, 0, 0) for col in range(256 * many)
    ]


def make_lookouts(spark, count: int, range_m: float):
    columns = (
        "id AS viewer_id",
        "128L AS eye_col",
        "128L AS eye_row",
        "2D + id AS eye_z",
        f"{range_m}D AS range_m",
    )
    return spark.range(count).selectExpr(*columns)


def test_view_partition_count_scales_with_observer_count(spark, many, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 8 * 101**2)
    views_df = sightlines.views(
        make_lookouts(spark, many, 29.5),
        Raster.of(np.zeros((256, 256)), 0, 0).frame(spark),
    )
    assert views_df.rdd.getNumPartitions() == many
    assert {
        (row.viewer_id, row.targets ^ row.visible) for row in views_df.collect()
    } == {(n, 0) for n in range(many)}


def test_observer_selection_task_count_scales_with_view_count(
    spark, many, monkeypatch, calls
):
    monkeypatch.setattr(session, "TASK_BYTES", 100)
    views_df = spark.range(many).selectExpr(
        "id AS viewer_id", "id AS square_col", "0L AS square_row", "7L AS visible"
    )
    task_counts = calls(tasks, "task_count")
    assert sorted(siting.select_observers(views_df, 1).collect()) == [
        (n + 1, n, 3, 3 * n + 3) for n in range(many)
    ]
    assert task_counts == [many]


def test_large_las_file_is_decoded_in_small_batches(spark, tmp_path, monkeypatch):
    points = make_survey_points(1, 120_000)[["x", "y", "z"]].to_numpy()
    (tmp_path / "a.las").write_bytes(make_las_bytes(points, {3072: 3857}))
    headers_df = las.read_headers(spark, str(tmp_path))
    monkeypatch.setattr(
        las,
        "map_rows",
        lambda splits_df, decode, *_, keep: map(
            decode, tasks.Rows(splits_df.toArrow())
        ),
    )
    batches = [batch for split in las.read_points(headers_df) for batch in split]
    assert max(len(batch["x"]) for batch in batches) < 60_000
    np.testing.assert_array_equal(
        np.concatenate([batch["record_no"] for batch in batches]), np.arange(120_000)
    )
    np.testing.assert_allclose(
        np.concatenate([batch["z"] for batch in batches]), points[:, 2], atol=0.01
    )


def test_min_visible_heights_avoid_cell_shuffle_and_are_unaffected_by_skew_handling(
    spark, capsys
):
    elevations = np.zeros((256, 256))
    elevations[:, 130] = 9
    observers_df = make_lookouts(spark, 2, 6).withColumn(
        "range_m", expr("6D + 6 * viewer_id")
    )
    dem = Raster.of(elevations, 0, 0)
    heights_df = lookouts.compute_min_visible_heights(observers_df, dem.frame(spark))
    heights_df.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line and "cell_col" in line
    ]
    height_rows = sorted(heights_df.collect())
    assert (132, 128, 0, pytest.approx(15)) in height_rows
    assert height_rows == sorted(
        lookouts.compute_min_visible_heights(
            observers_df, dem.frame(spark), squares_per_task=1
        ).collect()
    )
