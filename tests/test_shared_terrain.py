"""Observers share terrain to reduce shuffle volume, with the same results as evaluating each one separately."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from terrafold.operators import lookouts, sightlines, skew
from terrafold.operators import tiles as tile_operators
from tests.support import Raster, assert_same_rows, frame

LOOKOUTS_SCHEMA = (
    "viewer_id long, eye_col long, eye_row long, eye_z double, range_m double"
)


@pytest.fixture(scope="module")
def hills() -> Raster:
    """Return rough terrain with a nodata void, centred on cell (512, 512) where four tile blocks meet."""
    elevations = np.random.default_rng(0).uniform(0, 2, (160, 160))
    elevations[70:74, 60:90] = np.nan
    return Raster.of(elevations, 432, 432)


def count_array_elements(df, column: str) -> int:
    return df.select(F.sum(size(column))).first()[0]


def test_overlapping_windows_read_terrain_once(spark, hills, calls):
    span_dfs = calls(sightlines, "read_spans")
    sightlines.views(
        frame(spark, [(n, 470 + n, 480, 3.0, 17.5) for n in range(6)], LOOKOUTS_SCHEMA),
        hills.frame(spark),
    )
    assert count_array_elements(span_dfs[0], "values") < 61**2


def test_nearby_observers_emit_one_height_per_cell_hidden_from_all(spark, hills, calls):
    view_dfs = calls(lookouts, "views")
    observers_df = frame(
        spark, [(n, 470 + 3 * n, 480, 3.0, 12.0) for n in range(4)], LOOKOUTS_SCHEMA
    )
    assert (
        0
        < lookouts.compute_min_visible_heights(observers_df, hills.frame(spark)).count()
        == count_array_elements(view_dfs[0], "seen_at_z")
    )


def test_min_visible_heights_are_empty_without_observers_or_terrain(spark, hills):
    observers_df = frame(spark, [(1, 480, 480, 2.0, 9.0)], LOOKOUTS_SCHEMA)
    tiles_df = hills.frame(spark)
    assert (
        lookouts.compute_min_visible_heights(
            frame(spark, [], LOOKOUTS_SCHEMA), tiles_df
        ).collect()
        == []
    )
    assert (
        lookouts.compute_min_visible_heights(
            observers_df, Raster({}).frame(spark)
        ).collect()
        == []
    )


def test_nan_range_raises(spark, hills):
    with pytest.raises(PythonException, match="ValueError"):
        sightlines.views(
            frame(spark, [(1, 480, 480, 2.0, np.nan)], LOOKOUTS_SCHEMA),
            hills.frame(spark),
        ).collect()


@pytest.mark.parametrize("broadcast", [True, False])
def test_sparse_sampling_shuffles_only_strips_around_sampled_cells(
    spark, calls, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(
            tile_operators,
            "broadcast_if_small",
            lambda df, _: skew.force_sort_merge_join(df),
        )
    strip_dfs = calls(tile_operators, "strips")
    key_dfs = calls(tile_operators, "broadcast_if_small")
    tiles_df = Raster.of(np.arange(512 * 256).reshape(512, 256), 0, 0).frame(spark)
    cells = [(col, row) for col in (0, 255) for row in (0, 3, 4, 255, 256)]
    sampled_df = tile_operators.sample_sparse(
        frame(spark, cells, "cell_col long, cell_row long"), tiles_df, "z"
    )
    assert_same_rows(
        sampled_df, [(col, row, 256.0 * row + col, True) for col, row in cells]
    )
    assert (strip_dfs[0].count(), key_dfs[0].count()) == (16, 2)


def test_sparse_sampling_preserves_duplicates_and_rows_missing_cell_tile_or_value(
    spark,
):
    tiles_df = Raster.of(np.full((2, 2), 7.0), 0, 0).frame(spark)
    schema = "id long, cell_col long, cell_row long"
    cells = [
        (None, 0, 0),
        (1, 1, 1),
        (1, 1, 1),
        (2, 9, 200),
        (3, None, 1),
        (4, 1, None),
        (5, 300, 1),
        (6, -1, -1),
    ]
    sampled_rows = (
        tile_operators.sample_sparse(frame(spark, cells, schema), tiles_df, "z")
        .orderBy("id")
        .collect()
    )
    expected_values = [(7, True)] * 3 + [(None, True)] + [(None, False)] * 4
    assert sampled_rows == [cell + value for cell, value in zip(cells, expected_values)]
    assert (
        tile_operators.sample_sparse(frame(spark, [], schema), tiles_df, "z").collect()
        == []
    )
