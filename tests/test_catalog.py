"""Test writing, reading, updating and deleting layers in a catalog folder."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest

from terrafold import storage
from terrafold.operators.distribution import compute_adaptive_histogram
from terrafold.operators.tiles import with_level
from terrafold.plans import viewshed
from terrafold.sources.catalog import Catalog
from terrafold.sources.tables import SCHEMAS
from tests.support import HALF_WORLD_M, Raster, assert_same_tiles, frame


def flat(value: float, *keys) -> Raster:
    return Raster({key: np.full((256, 256), value) for key in keys})


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path), block_bits=1)


def write(
    catalog: Catalog, raster: Raster, layer_name: str = "dem", zoom: int = 3, **options
) -> None:
    catalog.write(with_level(raster.frame(catalog.spark), layer_name, zoom), **options)


def reopen_catalog(catalog: Catalog) -> Catalog:
    return Catalog(catalog.spark, catalog.folder)


def test_tiles_and_metadata_round_trip(catalog):
    raster = Raster.of(np.random.default_rng(0).normal(0, 1, (300, 300)), 500, 1000)
    write(catalog, raster)
    catalog = reopen_catalog(catalog)
    assert_same_tiles(catalog.read("dem", 3), raster, atol=0)
    np.testing.assert_array_equal(
        catalog.read_tile("dem", 3, 2, 4), raster.tiles[2, 4].ravel()
    )
    assert (
        catalog.read_tile("dem", 3, 7, 7) is None
        and catalog.read_tile("other", 3, 2, 4) is None
    )
    assert catalog.read_tile("dem", 3, -1, 2**40) is None
    assert catalog.attribute("dem", 3, "metadata") == {
        "crs": "EPSG:3857",
        "cell_type": "float64",
        "tile_size": 256,
        "cell_width": HALF_WORLD_M / 1024,
        "extent": pytest.approx(
            {
                "xmin": -0.75 * HALF_WORLD_M,
                "ymin": -0.5 * HALF_WORLD_M,
                "xmax": 0,
                "ymax": 0.25 * HALF_WORLD_M,
            }
        ),
        "bounds": {"col_min": 1, "row_min": 3, "col_max": 3, "row_max": 5},
    }
    with pytest.raises(LookupError):
        catalog.read("dem", 4)
    with pytest.raises(LookupError):
        catalog.attribute("dem", 0, "histogram")


def test_files_cover_disjoint_z_order_ranges(catalog, tmp_path):
    write(catalog, flat(1.0, *itertools.product(range(1, 6), range(4))))
    z_ranges = sorted(
        pq.ParquetFile(path).read(["z_index"])[0].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    )
    z_indices = [index for z_range in z_ranges for index in z_range]
    assert (
        len(z_ranges) == 6
        and z_indices == sorted(set(z_indices))
        and len(z_indices) == 20
        and z_indices[-1] == 27
    )


def test_reads_prune_partitions_without_requested_tiles(spark, catalog, tmp_path):
    requested = flat(1.0, (0, 0), (7, 7))
    write(catalog, flat(1.0, *requested.tiles, (3, 3)))
    (pruned_file,) = tmp_path.rglob("block=3/*.parquet")
    pruned_file.write_bytes(b"a corrupt file, made up for the test")
    assert_same_tiles(
        catalog.scan(only=requested.frame(spark).drop("cells")), requested
    )
    assert catalog.read_tile("dem", 3, 7, 7)[0] == 1


def test_unusual_layer_names_do_not_collide(spark, catalog):
    names = [
        "",
        " ",
        "dem",
        "DEM",
        "dem ",
        "007",
        "7",
        "../x",
        "a=b/c",
        "höhe",
        "h_he",
        "%2F",
        "*",
        "x" * 400,
    ]
    rows = [(name, 0, 0, 0, np.full(65536, 1.0 * n)) for n, name in enumerate(names)]
    catalog.write(frame(spark, rows, SCHEMAS["raster_tiles"]))
    assert reopen_catalog(catalog).layer_names() == sorted(names)
    assert dict(catalog.scan().selectExpr("cells[0]", "layer_name").collect()) == dict(
        enumerate(names)
    )


def test_replacing_existing_level_requires_overwrite(catalog):
    write(catalog, flat(1.0, (0, 0), (5, 5)))
    with pytest.raises(FileExistsError):
        write(catalog, flat(2.0, (0, 0)))
    assert_same_tiles(reopen_catalog(catalog).read("dem", 3), flat(1.0, (0, 0), (5, 5)))
    write(catalog, flat(3.0, (0, 0)), overwrite=True)
    assert_same_tiles(reopen_catalog(catalog).read("dem", 3), flat(3.0, (0, 0)))


def test_delete_removes_only_files_written_by_same_instance(catalog, tmp_path):
    write(catalog, flat(1.0, (0, 0)), "earlier")
    existing_files = set(tmp_path.rglob("*.parquet"))
    reopened = reopen_catalog(catalog)
    write(reopened, flat(1.0, (0, 0)), "own")
    assert (
        reopened.delete("earlier")
        and reopened.delete("own", 3)
        and not reopened.delete("own", 3)
    )
    assert (
        reopen_catalog(catalog).levels() == []
        and set(tmp_path.rglob("*.parquet")) == existing_files
    )
    assert ["layer=earlier-" in folder for folder in reopened.obsolete_folders()] == [
        True
    ]


def test_folder_manager_never_deletes_unmanaged_paths(spark, tmp_path):
    manager = storage.FolderManager(spark)
    managed_path = manager.new(f"{tmp_path}/new-")
    for folder in (managed_path, f"{managed_path}-other", f"{tmp_path}/given"):
        storage.create_folder(spark, folder)
    for folder in (
        str(tmp_path),
        f"{managed_path}-other",
        f"{managed_path}/../given",
        managed_path,
    ):
        manager.release(folder)
    assert {str(path) for path in tmp_path.iterdir()} == {
        f"{managed_path}-other",
        f"{tmp_path}/given",
    }


def test_stale_writer_fails_on_commit_conflict(catalog):
    stale_writer = reopen_catalog(catalog)
    catalog.commit(marks={"writer": 1})
    with pytest.raises(FileExistsError):
        stale_writer.commit(marks={"writer": 2})
    assert reopen_catalog(catalog).mark("writer") == 1


def test_partitions_support_multiple_disjoint_files_and_mixed_block_sizes(
    spark, catalog, tmp_path
):
    write(catalog, flat(1.0, (9, 9)), "fine", 5)
    coarse_catalog = Catalog(spark, catalog.folder, block_bits=4)
    write(
        coarse_catalog,
        flat(2.0, *itertools.product((0, 7, 9, 15, 16), (1, 9))),
        "coarse",
        5,
    )
    files = list(tmp_path.glob("tiles/*/layer=coarse*/*/*/*.parquet"))
    z_indices = sum(
        sorted(pq.ParquetFile(path).read(["z_index"])[0].to_pylist() for path in files),
        [],
    )
    assert (len({path.parent for path in files}), len(files)) == (
        2,
        6,
    ) and z_indices == sorted(z_indices)
    tile_keys_df = frame(spark, [(9, 9)], "tile_col long, tile_row long")
    assert sorted(
        row.mean_z
        for row in reopen_catalog(coarse_catalog)
        .statistics(only=tile_keys_df)
        .collect()
    ) == [1, 2]


def test_observer_elevation_lookup_reads_only_its_partition(
    catalog, tmp_path, monkeypatch
):
    write(catalog, flat(7.0, (1, 3), (6, 3), (1, 7)))
    for path in set(tmp_path.rglob("block=*/*.parquet")) - set(
        tmp_path.rglob("block=2/*.parquet")
    ):
        path.write_bytes(b"a corrupt file, made up for the test")
    observers = []
    monkeypatch.setattr(
        viewshed.horizon, "viewshed", lambda _, resolved: observers.extend(resolved)
    )
    monkeypatch.setattr(viewshed, "publish_layer", lambda *_, replace: None)
    viewshed.publish_viewshed(
        catalog, [viewshed.DEFAULT_VIEWPOINT] * 2 + [viewshed.Viewpoint(0, 99)], zoom=3
    )
    assert [observer.z for observer in observers] == [8.5]
