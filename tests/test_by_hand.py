"""Test queries on small tables against hand-calculated values."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from terrafold.functions.attributes import histogram_buckets, metadata_bounds
from terrafold.queries import layers, parcels, terrain
from tests.awkward import timestamp_at
from tests.support import (
    CELL_M,
    HOME_COL,
    HOME_ROW,
    NORTH,
    WEST,
    Raster,
    Tables,
    assert_same_rows,
    frame,
    write_tables,
)

# Use the last cell in the home tile's first row, so data extending east crosses a tile boundary.
COL, ROW = HOME_COL * 256 + 255, HOME_ROW * 256


@pytest.fixture
def given(spark, tmp_path):
    def make_tables(dem: Raster = Raster({}), **rows_by_table) -> Tables:
        write_tables(
            tmp_path,
            raster_tiles=[("dem", 18, *row) for row in dem.rows()],
            **rows_by_table,
        )
        return Tables(spark, str(tmp_path))

    return make_tables


@pytest.fixture
def four_planes(given) -> Tables:
    """Build four 3x3 planes: flat, gradient 1 east, gradient 1 north, and gradient 3 east with 4 south."""
    south, east = np.mgrid[:3, :3] * CELL_M
    planes = [
        np.vstack([plane, [np.nan] * 3])
        for plane in (0 * east, east, -south, 3 * east + 4 * south)
    ]
    return given(Raster.of(np.vstack(planes), COL - 1, ROW - 1))


def test_slope_and_aspect(four_planes):
    # The last plane has a slope of atan(5) and an aspect of atan(3 / 4) west of north.
    angles = [(0, None), (45, 270), (45, 180), (78.6901, 323.1301)]
    expected = [
        (COL, ROW + 4 * plane_index, *slope_aspect)
        for plane_index, slope_aspect in enumerate(angles)
    ]
    assert_same_rows(four_planes.run(terrain.slope_aspect_cells), expected, atol=1e-4)


def test_hillshade(four_planes):
    shades = Raster.collect(
        four_planes.run(terrain.hillshade_tiles).rename(columns={"shades": "cells"})
    ).cells()
    # Expected shades are 255 times 0.7071, 1.2071 / 1.4142, 0.2071 / 1.4142 and 4.2071 / 5.0990.
    expected = {
        (ROW, COL): 180,
        (ROW + 4, COL): 218,
        (ROW + 8, COL): 37,
        (ROW + 12, COL): 210,
    }
    assert {cell: shade for cell, shade in shades.items() if shade != -1} == expected


def test_warp_around_origin(given):
    # The layer extends 0.9 m each way. The four target centres are 0.000005 degrees (0.556597 m) from both axes.
    y, x = (np.mgrid[3:-1:-1, :4] - 1.5) * CELL_M
    actual = given(Raster.of(10 + x + 2 * y, 2**25 - 2, 2**25 - 2)).run(
        layers.warp_dem_to_lonlat
    )
    assert_same_rows(
        actual,
        [(0, 0, 11.66979), (-1, 0, 10.55660), (0, -1, 9.44340), (-1, -1, 8.33021)],
        atol=1e-5,
    )


def test_window_is_split_at_tile_boundary(given):
    dem = Raster.of(
        np.array([[1, 2, 3, 4], [5, 6, np.nan, 8], [9, 10, 11, 12]]), COL - 1, ROW
    )
    vertices = [(255.4, 0.6), (257.9, 0.6), (257.9, 2.6)]
    ring = [
        {"x": WEST + east * CELL_M, "y": NORTH - south * CELL_M}
        for east, south in vertices
    ]
    expected = [
        (7, HOME_COL, HOME_ROW, COL, ROW + 1, 1, 2, 2, 8),
        (7, HOME_COL + 1, HOME_ROW, COL + 1, ROW + 1, 2, 2, 3, 31 / 3),
    ]
    assert_same_rows(
        given(dem, parcels=[(7, None, ring)]).run(parcels.read_layer_windows), expected
    )


@pytest.mark.parametrize(
    ("parse", "text"),
    [
        (histogram_buckets, '{"buckets": [{"value": 1, "count": 2}]}'),
        (
            metadata_bounds,
            '{"bounds": {"col_min": 1, "row_min": 2, "col_max": 3, "row_max": 4}}',
        ),
    ],
)
def test_json_with_trailing_non_whitespace_parses_to_null(spark, parse, text):
    # The non-whitespace suffixes deliberately make the JSON malformed.
    suffixes = [
        "",
        " \n",
        ', "x": 1',
        ', "digest": "x"}',
        f', "value": {text}',
        "}",
        ",",
        " 1",
    ]
    json_df = frame(
        spark,
        [(suffix, text + suffix) for suffix in suffixes],
        "tail string, text string",
    )
    assert [
        row.tail for row in json_df.where(parse(col("text")).isNotNull()).collect()
    ] == ["", " \n"]
