"""Small input tables covering edge cases. All rows, files and malformed strings are synthetic."""

from __future__ import annotations

import json
import struct
from datetime import UTC, datetime, timedelta

import numpy as np
from tests.support import (
    CELL_M,
    HOME_COL,
    HOME_ROW,
    NORTH,
    TILE_M,
    WEST,
    HALF_WORLD_M,
    Raster,
    make_las_bytes,
    to_lon_lat,
)

NAN, INF = float("nan"), float("inf")
# The data is located around the corner that the home tile shares with its east and south neighbours.
CORNER_X, CORNER_Y = WEST + TILE_M, NORTH - TILE_M
CORNER_COL = (HOME_COL + 1) * 256
CORNER_ROW = (HOME_ROW + 1) * 256


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def offset_from_corner(east: float, north: float) -> tuple[float, float]:
    return CORNER_X + east, CORNER_Y + north


def terrain(seed: int) -> np.ndarray:
    """Generate terraced terrain near sea level, with flats, pits and NoData gaps that cross tile boundaries."""
    rng = np.random.default_rng(seed)
    rows, cols = np.mgrid[-110:60, -110:60]
    elevations = (
        np.round(
            8 * np.sin(cols / 11 + seed)
            + 6 * np.cos(rows / 8)
            + rng.normal(0, 0.25, rows.shape)
        )
        / 4
    )
    elevations[(abs(rows + 25) < 4) & (abs(cols) < 55)] = 1.0
    elevations[np.hypot(rows - 2, cols + 30) < 9] = NAN
    elevations[(rows == cols) & (rows > 10)] = NAN
    non_finite_mask = (rows > -60) & (rng.random(rows.shape) < 0.004)
    elevations[non_finite_mask] = rng.choice([NAN, INF, -INF], non_finite_mask.sum())
    return elevations


def raster_tiles() -> list[tuple]:
    dem, prior_dem = (
        Raster.of(terrain(seed), CORNER_COL - 110, CORNER_ROW - 110) for seed in (0, 1)
    )
    del prior_dem.tiles[HOME_COL + 1, HOME_ROW]
    dem.tiles[HOME_COL + 3, HOME_ROW] = np.full((256, 256), NAN)
    dem.tiles |= Raster.of(
        np.arange(12).reshape(3, 4), CORNER_COL - 256 * 2 + 252, CORNER_ROW + 256
    ).tiles
    rng = np.random.default_rng(2)
    levels = {
        ("dem", 18): dem,
        ("dem-prior", 18): prior_dem,
        ("regional-dem", 16): Raster.of(
            terrain(3)[60:140, 60:140], CORNER_COL // 4 - 30, CORNER_ROW // 4 - 70
        ),
        ("mast-viewshed", 18): Raster.of(
            rng.integers(0, 2, (9, 7)), CORNER_COL - 3, CORNER_ROW
        ),
        ("dem ", 9): Raster.of(np.full((5, 5), 7.25), 254, 254),
        ("dem ", 3): Raster.of(rng.lognormal(0, 3, (40, 40)), 0, 0),
        ("../höhe/007", 1): Raster.of(rng.normal(0, 1, (30, 30)), 240, 482),
        ("DEM", 0): Raster.of(np.full((1, 1), NAN), 0, 0),
    }
    return [(*level, *row) for level, raster in levels.items() for row in raster.rows()]


def layer_attributes() -> list[tuple]:
    def make_histogram(*buckets) -> str:
        return json.dumps(
            {"buckets": [{"value": value, "count": count} for value, count in buckets]}
        )

    def make_metadata(*bounds) -> str:
        return json.dumps(
            {"bounds": dict(zip(("col_min", "row_min", "col_max", "row_max"), bounds))}
        )

    histograms = {
        "dem": make_histogram((2.5, 7), (-1, 1), (0.25, 12), (0.25, 3), (1.0, 17)),
        "mast-viewshed": make_histogram((1, 1), (0, 19)),
        "../höhe/007": make_histogram((0.0, 2**62), (1.0, 2**62), (-1.0, 2**62)),
        "DEM": make_histogram((0.0, 1)),
        "dem-prior": make_histogram((1.0, 5))[:-3],
        "no buckets": make_histogram(),
        "zero count": make_histogram((1.0, 5), (2.0, 0)),
        "fractional count": make_histogram((1.0, 2.5)),
        "text value": make_histogram(("1.0", 5)),
        "null value": make_histogram((1.0, 5), (None, 5)),
        "trailing text": make_histogram((1.0, 5)) + " x",
        "single quotes": make_histogram((1.0, 5)).replace('"', "'"),
        "in a list": f"[{make_histogram((1.0, 5))}]",
        "blank": "",
        "null": None,
    }
    metadata_by_level = {
        ("dem", 18): make_metadata(HOME_COL, HOME_ROW, HOME_COL + 1, HOME_ROW + 1),
        ("dem", 17): make_metadata(0, 0, 1, 1),
        ("dem ", 9): make_metadata(0, 0, 1, 1),
        ("dem-prior", 18): make_metadata(0, 0, 1),
        ("regional-dem", 16): make_metadata(0, 0, 1, 1.5),
        ("mast-viewshed", 0): make_metadata("0", 0, 0, 0),
        ("ghost", 3): "[]",
        ("ghost", 4): None,
    }
    rows = [(name, 0, "histogram", text) for name, text in histograms.items()]
    rows += [(*level, "metadata", text) for level, text in metadata_by_level.items()]
    return [
        *rows,
        ("regional-dem", 16, "histogram", make_histogram((1.0, 5))),
        ("dem", 18, "lineage", make_metadata(1, 2, 3, 4)),
    ]


def color_ramps() -> list[tuple]:
    base_colors = {"viridis": 0x01020304, "inferno": 0x0C0A0807}
    return [
        (name, index, base_color * index)
        for name, base_color in base_colors.items()
        for index in range(1, 21)
    ]


def lidar_points() -> list[tuple]:
    rng = np.random.default_rng(4)
    xy_coords = [
        offset_from_corner(*offset) for offset in rng.uniform(-45, 30, (1200, 2))
    ]
    xy_coords += [
        (round(CORNER_X) + east, round(CORNER_Y) - 60 + north)
        for east in range(-6, 7, 2)
        for north in range(7)
    ]
    xy_coords += (
        [offset_from_corner(-5, 5)] * 150
        + [(0.0, 0.0)] * 5
        + [offset_from_corner(-0.0001, 20), offset_from_corner(0.0001, 20)]
    )
    xy_coords += [
        offset_from_corner(TILE_M + 5, 5),
        offset_from_corner(TILE_M + 9, 30),
    ] + [(5000.0 + n, 7000.0 + 2 * n) for n in range(5)]
    xy_coords += [
        (HALF_WORLD_M - east, north - HALF_WORLD_M)
        for east, north in ((1, 1), (9, 2), (4, 8))
    ]
    positions = [(x, y, round(rng.normal(1, 2), 2)) for x, y in xy_coords]
    positions += [
        (None, 1.0, 1.0),
        (NAN, 1.0, None),
        (1.0, NAN, 1.0),
        (*offset_from_corner(1, 1), INF),
    ]
    positions += [(HALF_WORLD_M, 0.0, 1.0), (1e300, 1.0, 1.0)]
    rows = []
    for index, position in enumerate(positions):
        flight_line = (
            None if index % 17 == 0 else 99 if position[0] == 0 else index % 4 - 1
        )
        class_code = (2, 2, 6, 2, 5, None, 6, 7, 2, 18, 9)[index % 11]
        acquired_at = None if index % 13 == 0 else timestamp_at(23.9 * (index % 5))
        intensity = None if index % 3 == 0 else index % 256
        returns = (1 + index % 7 // 6, 1 + index % 7 // 5)
        timestamps = acquired_at, timestamp_at(index % 300)
        rows.append(
            (
                index - 20,
                index % 6,
                flight_line,
                *position,
                intensity,
                *returns,
                0,
                class_code,
                *timestamps,
            )
        )
    return rows + rows[::9] + rows[-3:]


def las_second_delivery() -> list[tuple]:
    rng = np.random.default_rng(7)
    mercator_points = rng.uniform(
        (*offset_from_corner(TILE_M + 5, 5), 19),
        (*offset_from_corner(TILE_M + 60, 70), 20),
        (60, 3),
    )
    utm_south_points = rng.uniform(
        (334_000, 6_252_000, 8), (334_050, 6_252_050, 9), (30, 3)
    )
    crs_wkt = b'PROJCS["made up",GEOGCS["x",AUTHORITY["EPSG","4326"]],AUTHORITY["EPSG","32756"]]\0AUTHORITY["EPSG","3857"]'
    las14_options = {
        "minor": 4,
        "point_format": 8,
        "record_length": 38,
        "tail": bytes([1, 200, 0xC9, 0xFF, 70]),
    }
    contents = [
        make_las_bytes(
            mercator_points,
            {3072: 3857},
            tail=bytes([44, 1, 0b11_011_010, 0b101_00110]),
        ),
        make_las_bytes(
            [(*offset_from_corner(9 * TILE_M + n, 5), 1.0) for n in (5, 9)],
            {3072: 3857},
        ),
        make_las_bytes(utm_south_points, text=crs_wkt, **las14_options),
        make_las_bytes(utm_south_points, {1024: 1}, text=crs_wkt),
        make_las_bytes(
            utm_south_points,
            {3072: 32733},
            text=crs_wkt,
            point_format=5,
            record_length=63,
        ),
        make_las_bytes(utm_south_points, {3072: 2263}, text=crs_wkt, **las14_options),
        make_las_bytes(utm_south_points, text=b"LOCAL_CS[]\0", **las14_options),
        make_las_bytes(
            utm_south_points, text=crs_wkt, **las14_options | {"record_length": 29}
        ),
        make_las_bytes(
            utm_south_points, text=crs_wkt, **las14_options | {"point_format": 11}
        ),
        None,
    ]
    return [
        (n, f"{n}.las", timestamp_at(900 + n), content)
        for n, content in enumerate(contents)
    ]


def dem_patches() -> list[tuple]:
    def make_patch(
        patch_id,
        col_offset,
        row_offset,
        n_cols,
        n_rows,
        base_elevation,
        surveyed_hour,
        received_hour,
        count=None,
    ):
        cells = [
            base_elevation + n / 64 if n % 7 != 3 else NAN
            for n in range(n_cols * n_rows if count is None else count)
        ]
        surveyed_at = None if surveyed_hour is None else timestamp_at(surveyed_hour)
        return (
            patch_id,
            CORNER_COL + col_offset,
            CORNER_ROW + row_offset,
            n_cols,
            n_rows,
            cells,
            surveyed_at,
            timestamp_at(received_hour),
        )

    rows = [
        make_patch(1, -5, -4, 11, 9, 30.0, 5, 1),
        make_patch(2, -3, -3, 4, 4, 40.0, 5, 2),
        make_patch(3, -8, -8, 9, 9, 50.0, 1, 90),
        make_patch(9, -9, 0, 20, 2, 60.0, None, 50),
        make_patch(4, 254, 10, 5, 3, 70.0, 2, 3),
        make_patch(5, 0, 0, 3, 3, INF, 99, 4),
        make_patch(6, 0, 0, 3, 3, 80.0, 99, 5, count=8),
        make_patch(7, 0, 0, -2, -2, 80.0, 99, 60, count=4),
        make_patch(8, 0, 0, 65536, 65536, 80.0, 99, 70, count=0),
        make_patch(10, 2**26 - 1 - CORNER_COL, 0, 2, 1, 80.0, 99, 6),
        make_patch(11, 2**26 - 2 - CORNER_COL, -CORNER_ROW, 2, 1, 90.0, 99, 80),
        (12, 2**63 - 1, -1, 1, 1, [1.0], None, timestamp_at(7)),
        (13, 5, 5, 1, 1, None, None, timestamp_at(8)),
    ]
    return rows + rows[:2] + rows[-1:]


def viewers() -> list[tuple]:
    viewpoints = [
        (-9, 7, 1.5, 14.0),
        (-9, 7, None, 9.0),
        (3, -3, 12.0, 1e12),
        (-1, 30, 0.1, 0.2),
        (-40, 40, 9.0, 25.0),
    ]
    viewpoints += [
        (10, 12, 2.0, 20 * CELL_M),
        (-25, -20, 30.0, 22.0),
        (-18, -1, 1.5, 10.0),
        (900, 0, 1.5, 10.0),
    ]
    rows = [
        (*map(float, to_lon_lat(*offset_from_corner(east, north))), height, radius)
        for east, north, height, radius in viewpoints
    ]
    edge_case_positions = [
        (None, 1.0),
        (1.0, NAN),
        (180.0, 0.0),
        (0.0, 85.01),
        (0.0, -85.0),
        (29.3, -90.2),
        (INF, 0.0),
    ]
    return [
        (50 - n, *row)
        for n, row in enumerate(
            rows + [(*position, 1.5, 50.0) for position in edge_case_positions]
        )
    ]


def tile_requests() -> list[tuple]:
    tile_key = f"18/{HOME_COL}/{HOME_ROW}"
    paths = [
        f"/tiles/{layer}/{tile_key}"
        for layer in ("dem", "dem", "DEM", "dem ", "dem-prior", "", "a/b", "d\nm")
    ]
    paths += [
        f"/tiles/dem/{tile_key}{suffix}"
        for suffix in (".png", "/", "?v=2", "0", "\n", "１", "x" * 5000)
    ]
    paths += [f"/tiles/dem/{'0' * 30}18/0{HOME_COL + 3}/{HOME_ROW}"]
    paths += [f"/tiles/mast-viewshed/18/{HOME_COL}/{HOME_ROW + 1}"]
    paths += [
        f"/tiles/dem/{coords}"
        for coords in ("1/2", "1/2/-3", "1/+2/3", "1/2/２", "1/2x/3", "1/2/2147483648")
    ]
    paths += ["/tiles/dem/2147483647/2147483647/2147483647", "/tiles/DEM/0/0/0"]
    paths += [f" /tiles/dem/{tile_key}", "/ping", "", None]
    rows = [
        (
            n,
            None if n % 5 == 0 else n % 3,
            path,
            None if n % 11 == 0 else timestamp_at(n / 20),
            timestamp_at(n % 9),
        )
        for n, path in enumerate(4 * paths)
    ]
    return rows + rows[::4]


def _make_vertices(*offsets) -> list[dict]:
    return [dict(zip("xy", offset_from_corner(*offset))) for offset in offsets]


def _make_invalid_geometries() -> list:
    segment = _make_vertices((0, 0), (9, 0))
    return [
        None,
        [],
        segment[:1],
        [*segment, None],
        [*segment, {"x": None, "y": 1.0}],
        [*segment, {"x": NAN, "y": 1.0}],
    ]


def parcels() -> list[tuple]:
    star_offsets = [
        (radius * np.cos(n / 20), radius * np.sin(n / 20))
        for n, radius in enumerate([12, 25] * 62)
    ]
    rings = [
        _make_vertices((-20, -20), (20, -21), (21, 20), (-22, 19)),
        _make_vertices((-10, 10), (10, 11), (10, 11), (11, -10), (-10, 10)),
        _make_vertices((-30, -9), (5, 14), (5, -9), (-30, 14.5)),
        _make_vertices(*star_offsets),
        _make_vertices((1.1, 1.1), (1.11, 1.1), (1.1, 1.11)),
        _make_vertices((3, 3), (3, 3), (3, 3)),
        _make_vertices((-33, 21), (-30, -12), (9e6, -3e6)),
        _make_vertices((5e3, 0), (6e3, 0), (6e3, 1e3)),
        _make_vertices((0, 0), (9, 0)),
        *_make_invalid_geometries(),
    ]
    land_uses = [" Dépôt ", "MARSH", "", "  ", None]
    return [(n, land_uses[n % len(land_uses)], ring) for n, ring in enumerate(rings)]


def dike_lines() -> list[tuple]:
    crests = [
        _make_vertices(
            (-50.2, 3.1), (-50.2, 3.1), (-10.4, -2.2), (-10.1, -2.3), (25.7, 14.9)
        ),
        _make_vertices((-9.1, 7.2), (-8.9, 7.1), (2.2, -12.3)),
        [
            {"x": float(round(CORNER_X) + east), "y": round(CORNER_Y) + 15.0}
            for east in (-20, -5, 10)
        ],
        _make_vertices((4, 4), (4, 4)),
        _make_vertices((-20.5, 20.5), (9000.3, 800.1)),
        *_make_invalid_geometries(),
    ]
    return [(n, None if n == 1 else 1.25, crest) for n, crest in enumerate(crests)]


def control_points() -> list[tuple]:
    rng = np.random.default_rng(6)
    land_covers = ["open", " Forest ", "FOREST", None, " "]
    points = [
        (
            *offset_from_corner(*rng.uniform(-40, 30, 2)),
            rng.normal(),
            land_covers[n % 5],
        )
        for n in range(60)
    ]
    points += [
        (*offset_from_corner(0.1, -0.1), 1.0, "corner"),
        (1e300, 0.0, 1.0, "far"),
    ]
    points += [(*offset_from_corner(1, 1), NAN, "nan"), (None, 0.0, 1.0, "x")]
    rows = [(n // 2, *point, timestamp_at(n)) for n, point in enumerate(points)]
    return rows + rows[:5] + [(*rows[0][:-1], timestamp_at(500))]
