"""Layers, files and tables written by queries, read back from the caller's output directory."""

import struct
import zlib

import numpy as np
import pytest

from terrafold.operators.tiles import to_cells
from terrafold.queries import deliveries, hydrology, points, terrain
from terrafold.sources.catalog import Catalog
from terrafold.sources.manifest import AppendOnlyTable
from tests.support import HALF_WORLD_M, assert_same_rows, to_pandas

CELL_KEY = ["cell_col", "cell_row"]


@pytest.fixture
def layer(spark, tmp_path):
    return lambda name, column, zoom=18: to_cells(
        Catalog(spark, f"{tmp_path}/catalog").read(name, zoom), column
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: to_pandas(AppendOnlyTable(spark, f"{tmp_path}/{name}").read())


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (terrain.fill_voids_from_regional, "dem-mosaic"),
        (hydrology.flatten_water_surfaces, "dem-flattened"),
    ],
)
def test_repaired_layer_contains_existing_and_added_cells(
    spark, sample_tables, tmp_path, layer, query, name
):
    added_pdf = to_pandas(query(spark, sample_tables.folder, str(tmp_path)))[
        [*CELL_KEY, "z"]
    ]
    existing_cells = [
        (col, row, z) for (row, col), z in sample_tables.layer().data().items()
    ]
    assert len(added_pdf)
    assert_same_rows(
        layer(name, "z"), [*existing_cells, *added_pdf.itertuples(index=False)]
    )
