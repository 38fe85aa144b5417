"""Test the CLI end to end, from a folder of LAS files to map images."""

import pyarrow.parquet as pq
import pytest

from terrafold import cli
from terrafold.sources.catalog import Catalog
from terrafold.sources.manifest import AppendOnlyTable
from terrafold.sources.ramps import default_ramps
from terrafold.sources.tables import SCHEMAS
from terrafold.streaming import deliveries, progress
from tests import awkward
from tests.support import (
    HOME_COL,
    HOME_ROW,
    NORTH,
    WEST,
    make_arrow_table,
    make_las_bytes,
    to_lon_lat,
    decode_png_pixels,
)

FLAT_FIELD = [
    (WEST + east, NORTH - south, 5.0) for east in (10, 140) for south in (10, 140)
]


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args) -> str:
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "süd + west 100%.las").write_bytes(
        make_las_bytes(FLAT_FIELD, {3072: 3857})
    )
    (folder / "notes.txt").write_text("made up for the test")
    return folder


def test_las_delivery_to_map_images_end_to_end(spark, run, delivery, tmp_path):
    catalog_dir = tmp_path / "catalog"
    images_dir = tmp_path / "images"
    assert (
        run("count", "--input", delivery) == "4 points in 1 files; 1 files rejected\n"
    )
    run("ingest", "--input", delivery, "--catalog", catalog_dir)
    run(
        "viewshed",
        "--catalog",
        catalog_dir,
        "--viewpoint",
        *to_lon_lat(WEST + 70, NORTH - 70),
        "--height",
        2,
    )
    assert [
        line.partition(":")[0]
        for line in run("layers", "--catalog", catalog_dir).splitlines()
    ] == ["dem", "viewshed"]
    assert (
        run("seed", "--catalog", catalog_dir, "--output", images_dir)
        == "38 images written\n"
    )
    pixels = decode_png_pixels(
        (
            images_dir / "viewshed" / "18" / str(HOME_COL) / f"{HOME_ROW}.png"
        ).read_bytes()
    )
    assert set(pixels.ravel()) == {0, 0x000004FF}

    request_log = [
        (n, 1, f"/tiles/dem/{key}", None, awkward.timestamp_at(n))
        for n, key in enumerate(["0/0/0", "1/1/1"])
    ]
    pq.write_table(
        make_arrow_table(request_log, SCHEMAS["tile_requests"]),
        tmp_path / "log.parquet",
    )
    serve_output = run(
        "serve",
        "--input",
        tmp_path / "log.parquet",
        "--catalog",
        catalog_dir,
        "--output",
        tmp_path / "served",
    )
    assert serve_output == "1 images written\n"

    assert (
        run(
            "export",
            "--catalog",
            catalog_dir,
            "--output",
            tmp_path / "sheets",
            "--zoom",
            18,
        )
        == "2 sheets written\n"
    )

    files = set(catalog_dir.rglob("*.parquet"))
    dropped_line, obsolete_line = run(
        "delete", "viewshed", "--catalog", catalog_dir
    ).splitlines()
    assert dropped_line == "dropped from the catalog"
    assert obsolete_line.startswith("21 unused folders of earlier runs stay on disk")
    assert files <= set(catalog_dir.rglob("*.parquet"))
    assert Catalog(spark, str(catalog_dir)).layer_names() == ["dem"]
    assert run("obsolete", "--catalog", catalog_dir).count("layer=viewshed") == 19
    summary_line, *stale_lines = run(
        "seed", "--catalog", catalog_dir, "--output", images_dir
    ).splitlines()
    assert (
        summary_line == "19 images written"
        and ["/images/viewshed/" in line for line in stale_lines] == [True] * 19
    )


def test_incoming_files_are_counted_once_across_restarts(
    spark, run, delivery, tmp_path
):
    run("watch-files", "--input", delivery, "--state", tmp_path / "state", "--once")
    (delivery / "later.las").write_bytes(make_las_bytes(FLAT_FIELD[:3]))
    run("watch-files", "--input", delivery, "--state", tmp_path / "state", "--once")
    assert tuple(
        deliveries.read_daily_totals(spark, f"{tmp_path}/state").groupBy().sum().first()
    ) == (2, 1, 7)
    assert (
        AppendOnlyTable(spark, f"{tmp_path}/state/quarantine")
        .read()
        .first()
        .path.endswith("/notes.txt")
    )


def test_hidden_and_empty_files_are_not_skipped(spark, run, delivery, tmp_path):
    contents = {
        "_b.las": make_las_bytes(FLAT_FIELD),
        ".c.las": make_las_bytes(FLAT_FIELD[:1]),
        "empty.las": b"",
    }
    for name, content in contents.items():
        (delivery / name).write_bytes(content)
    run("watch-files", "--input", delivery, "--state", tmp_path / "state", "--once")
    assert tuple(
        deliveries.read_daily_totals(spark, f"{tmp_path}/state").groupBy().sum().first()
    ) == (3, 2, 9)
    assert (
        run("count", "--input", delivery) == "9 points in 3 files; 2 files rejected\n"
    )


def test_streamed_layer_can_be_seeded_at_every_zoom(run, tmp_path):
    rows = [
        (n, 0, 0, *point, 0, 1, 1, 0, 2, None, awkward.timestamp_at(n))
        for n, point in enumerate(FLAT_FIELD)
    ]
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["lidar_points"]), tmp_path / "in" / "0.parquet"
    )
    run(
        "watch-points",
        "--input",
        tmp_path / "in",
        "--state",
        tmp_path / "job",
        "--catalog",
        tmp_path / "c",
        "--once",
    )
    run("seed", "--catalog", tmp_path / "c", "--output", tmp_path / "images")
    assert sorted(
        int(image.parts[-3]) for image in tmp_path.glob("images/dem/*/*/*.png")
    ) == list(range(19))


def test_counts_late_points_and_ignores_duplicates(spark, run, tmp_path):
    def make_point(point_id: int, hours: float) -> tuple:
        return (
            point_id,
            0,
            0,
            *FLAT_FIELD[0],
            0,
            1,
            1,
            0,
            2,
            awkward.timestamp_at(0),
            awkward.timestamp_at(hours),
        )

    (tmp_path / "in").mkdir()
    for batch_id, batch in enumerate(
        [[make_point(1, 0)], [make_point(1, 0), make_point(2, -9999)]]
    ):
        pq.write_table(
            make_arrow_table(batch, SCHEMAS["lidar_points"]),
            tmp_path / "in" / f"{batch_id}.parquet",
        )
        run(
            "watch-progress",
            "--input",
            tmp_path / "in",
            "--state",
            tmp_path / "out",
            "--once",
        )
    assert (
        progress.read_daily_tile_stats(spark, f"{tmp_path}/out").first().num_points == 2
    )


def test_user_error_is_reported_in_one_line(spark, capsys, tmp_path):
    assert cli.main(["count", "--input", str(tmp_path / "absent")]) == 1
    assert cli.main(["viewshed", "--catalog", str(tmp_path)]) == 1
    count_error, viewshed_error = capsys.readouterr().err.splitlines()
    assert "there is no folder" in count_error
    assert "has no layer 'dem' at zoom 18" in viewshed_error


def test_default_ramps_have_twenty_opaque_colours(spark):
    ramps = default_ramps(spark).toPandas().groupby("ramp_name").rgba
    assert ramps.nunique().to_dict() == {"inferno": 20, "viridis": 20}
    assert (ramps.first()["viridis"], ramps.last()["viridis"]) == (
        0x440154FF,
        0xFDE725FF,
    )
