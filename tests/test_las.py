"""Reading, validating, reprojecting and writing LAS files."""

import numpy as np
import pandas as pd
import pytest

from terrafold.operators import points
from terrafold.operators.deliveries import flag_duplicate_files
from terrafold.plans.count import count_delivery
from terrafold.queries import deliveries
from terrafold.sources import las
from terrafold.sources.manifest import AppendOnlyTable
from tests.support import assert_same_rows, frame, make_las_bytes, to_pandas


@pytest.mark.parametrize(
    ("epsg", "position", "expected"),
    [
        (4326, (-90.2528, 29.343032), (-10046895.73866716, 3419379.1917062826)),
        (26915, (766742.363, 3249126.835), (-10046895.73866716, 3419379.1917062826)),
        (32631, (166021.4431, 0.0), (0.0, 0.0)),
    ],
)
def test_reprojects_known_coordinates_to_web_mercator(spark, epsg, position, expected):
    projected = points.reproject(
        frame(spark, [(epsg, *position)], "epsg int, x double, y double")
    ).first()
    assert (projected.x, projected.y) == pytest.approx(expected, abs=2e-3)


@pytest.mark.parametrize("range_bytes", [7, 29, 1000])
def test_any_range_size_reads_each_record_once(spark, tmp_path, range_bytes):
    (tmp_path / "one file").write_bytes(
        make_las_bytes([(n, 2 * n, 3 * n) for n in range(100)], record_length=29)
    )
    points_df = las.read_points(
        las.read_headers(spark, str(tmp_path)), range_bytes=range_bytes
    )
    assert_same_rows(points_df, [(n, None, n, 2 * n, 3 * n) for n in range(100)])


def test_count_includes_hidden_empty_and_nested_files(spark, tmp_path):
    delivery_dir = tmp_path / "lot 1 é"
    valid_las = make_las_bytes([(1, 2, 3)] * 4)
    (delivery_dir / "a" / "b").mkdir(parents=True)
    for name, content in {
        "_first": valid_las,
        "a/b/.second": valid_las,
        "empty.las": b"",
        "a/cut.las": valid_las[:-1],
    }.items():
        (delivery_dir / name).write_bytes(content)
    assert tuple(
        count_delivery(spark, str(delivery_dir), str(tmp_path / "rejects")).first()
    ) == (8, 2, 2)
    rejects_pdf = to_pandas(AppendOnlyTable(spark, str(tmp_path / "rejects")).read())
    assert {
        (row.path.rpartition("/")[2], row.reason) for row in rejects_pdf.itertuples()
    } == {
        ("empty.las", "not_las"),
        ("cut.las", "truncated"),
    }
    assert (
        flag_duplicate_files(las.read_headers(spark, str(delivery_dir)), "path")
        .dropna(subset="copy_of")
        .count()
        == 1
    )


def test_empty_directory_returns_zero_counts(spark, tmp_path):
    assert tuple(count_delivery(spark, str(tmp_path)).first()) == (0, 0, 0)
