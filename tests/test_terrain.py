"""Contours, breaklines and simplified meshes."""

import numpy as np

from terrafold.operators import breaklines, mesh
from terrafold.queries import terrain
from tests.support import CELL_M, NORTH, WEST, Raster, to_pandas


def test_ring_dike_has_one_crest_between_two_toes(spark):
    rows, cols = np.mgrid[:512, :512]
    crest_distance = abs(np.hypot(rows - 250, cols - 260) - 140)
    elevations = (
        np.round(32 * (cols / 400 + np.clip((24 - crest_distance) / 5, 0, 4))) / 32
    )
    elevations[250, 400] = elevations[110, 256] = np.nan
    vertices_pdf = to_pandas(
        breaklines.extract_dike_breaklines(Raster.of(elevations).frame(spark))
    )
    vertices_pdf["radius"] = np.hypot(
        (NORTH - vertices_pdf.y) / CELL_M - 250.5,
        (vertices_pdf.x - WEST) / CELL_M - 260.5,
    )
    lines_pdf = (
        vertices_pdf.groupby(["line_id", "kind", "length_m"])
        .radius.agg(["min", "max"])
        .sort_values("min")
        .reset_index()
    )
    assert list(lines_pdf.kind) == ["toe", "crest", "toe"]
    np.testing.assert_allclose(
        lines_pdf[["min", "max"]], [[118, 118], [140, 140], [162, 162]], atol=2
    )
    np.testing.assert_allclose(
        lines_pdf.length_m, 2 * np.pi * CELL_M * np.array([118, 140, 162]), rtol=0.02
    )


def test_crest_is_continuous_across_sag(spark):
    rows, cols = np.mgrid[:256, :512]
    crest_height = 4 - np.clip(1 - abs(cols - 256) / 14, 0, 1)
    elevations = crest_height * np.clip((24 - abs(rows - 128.3)) / 20, 0, 1)
    crests_pdf = to_pandas(
        breaklines.extract_dike_breaklines(Raster.of(elevations).frame(spark))
    ).query("kind == 'crest'")
    assert crests_pdf.line_id.nunique() == 1
    assert crests_pdf.length_m.iloc[0] > 500 * CELL_M


def test_traced_crests_match_surveyed_crests(sample_tables):
    crests_pdf = sample_tables.run(terrain.trace_dike_breaklines).query(
        "kind == 'crest'"
    )
    surveyed_lines = sample_tables.read("dike_lines").crest.dropna()
    surveyed_xy = np.array(
        [(v["x"], v["y"]) for line in surveyed_lines for v in line], float
    )
    nearest_distances = np.hypot(
        surveyed_xy[:, :1] - crests_pdf.x.to_numpy(),
        surveyed_xy[:, 1:] - crests_pdf.y.to_numpy(),
    ).min(axis=1)
    assert np.nanmedian(nearest_distances) < 1.0


def assert_valid_mesh(dem: Raster, triangles: np.ndarray, max_error: float) -> None:
    cells = dem.data()
    top, left = np.min(list(cells), axis=0)
    bottom, right = np.max(list(cells), axis=0)
    elevations = dem.at(np.arange(left, right + 1), np.arange(top, bottom + 1)[:, None])
    covered = np.zeros(elevations.shape, bool)
    triangle_counts = np.zeros(elevations.shape, int)
    for vertex_cols, vertex_rows in zip(
        triangles[:, ::2] - left, triangles[:, 1::2] - top
    ):
        bbox = np.s_[
            vertex_rows.min() : vertex_rows.max() + 1,
            vertex_cols.min() : vertex_cols.max() + 1,
        ]
        rows, cols = np.mgrid[bbox]
        to_barycentric = np.linalg.inv([vertex_cols, vertex_rows, np.ones(3)])
        weights = np.tensordot(to_barycentric, [cols, rows, np.ones(rows.shape)], 1)
        inside = (weights > -1e-7).all(axis=0)
        assert not np.isnan(elevations[vertex_rows, vertex_cols]).any()
        assert not (
            abs(
                elevations[vertex_rows, vertex_cols] @ weights[:, inside]
                - elevations[bbox][inside]
            )
            > max_error + 1e-9
        ).any()
        covered[bbox] |= inside
        # Offset each test point from the cell centre to avoid edges, so it lies in two triangles only if they overlap.
        triangle_counts[bbox] += (
            weights + (to_barycentric @ (0.318309, 0.141421, 0))[:, None, None] > 0
        ).all(axis=0)
    valid_quads = ~np.isnan(
        elevations[:-1, :-1]
        + elevations[1:, :-1]
        + elevations[:-1, 1:]
        + elevations[1:, 1:]
    )
    assert (covered[:-1, :-1] & covered[1:, :-1] & covered[:-1, 1:] & covered[1:, 1:])[
        valid_quads
    ].all()
    assert triangle_counts.max() == 1 and triangle_counts[:-1, :-1][valid_quads].all()


def test_natural_terrain_mesh_has_far_fewer_triangles_than_cells(sample_tables):
    assert (
        len(sample_tables.run(terrain.simplify_dem_mesh))
        < len(sample_tables.layer().data()) / 50
    )


def test_plane_simplifies_to_two_triangles_per_tile(spark):
    plane = np.add.outer(np.arange(100) / 3, np.arange(400) / 7)
    assert mesh.simplify(Raster.of(plane).frame(spark), 0.01).count() == 4
