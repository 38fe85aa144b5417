"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import struct
import zlib
from dataclasses import dataclass
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrafold.sources.tables import SCHEMAS

HALF_WORLD_M = math.pi * 6378137
CELL_M = 2 * HALF_WORLD_M / 2**26
TILE_M = 256 * CELL_M
# The zoom-18 tile of the default viewpoint, and the coordinates of its north-west corner.
HOME_COL, HOME_ROW = 65351, 108704
WEST = HOME_COL * TILE_M - HALF_WORLD_M
NORTH = HALF_WORLD_M - HOME_ROW * TILE_M
TILES_SCHEMA = "tile_col long, tile_row long, cells array<double>"


@dataclass
class Raster:
    """An in-memory zoom-18 layer mapping (tile_col, tile_row) to a 256x256 array, with NaN for nodata."""

    tiles: dict[tuple[int, int], np.ndarray]

    @classmethod
    def of(
        cls, values: np.ndarray, col: int = HOME_COL * 256, row: int = HOME_ROW * 256
    ) -> Raster:
        """Split an array into NaN-padded tiles, with its north-west cell at (col, row)."""
        top, left = row % 256, col % 256
        padding = (
            (top, -(top + len(values)) % 256),
            (left, -(left + values.shape[1]) % 256),
        )
        padded = np.pad(values.astype(float), padding, constant_values=np.nan)
        keys = np.ndindex(len(padded) // 256, padded.shape[1] // 256)
        return cls(
            {
                (col // 256 + c, row // 256 + r): padded[r * 256 :, c * 256 :][
                    :256, :256
                ].copy()
                for r, c in keys
            }
        )

    @classmethod
    def collect(cls, tiles: DataFrame | pd.DataFrame) -> Raster:
        rows = (
            to_pandas(tiles) if isinstance(tiles, DataFrame) else tiles
        ).itertuples()
        tile_arrays = {
            (row.tile_col, row.tile_row): np.reshape(row.cells, (256, 256))
            for row in rows
        }
        return cls(
            {
                key: np.where(np.isfinite(values), values, np.nan)
                for key, values in tile_arrays.items()
            }
        )

    def rows(self) -> list[tuple]:
        return [(col, row, values.ravel()) for (col, row), values in self.tiles.items()]

    def frame(self, spark: SparkSession) -> DataFrame:
        return frame(spark, self.rows(), TILES_SCHEMA)

    def at(self, cols, rows) -> np.ndarray:
        """Look up cell values by arrays of column and row indices."""
        cols, rows = np.broadcast_arrays(cols, rows)
        values = np.full(cols.shape, np.nan)
        for (col, row), tile in self.tiles.items():
            in_tile = (cols >> 8 == col) & (rows >> 8 == row)
            values[in_tile] = tile[rows[in_tile] & 255, cols[in_tile] & 255]
        return values

    def cells(self) -> dict[tuple[int, int], float]:
        """Return all cell values keyed by (row, column), including nodata."""
        return {
            (row * 256 + r, col * 256 + c): value
            for (col, row), tile in self.tiles.items()
            for r, row_values in enumerate(tile.tolist())
            for c, value in enumerate(row_values)
        }

    def data(self) -> dict[tuple[int, int], float]:
        return {
            cell: value for cell, value in self.cells().items() if not math.isnan(value)
        }


@dataclass(frozen=True)
class Tables:
    """A folder of Parquet input tables."""

    spark: SparkSession
    folder: str

    def run(self, query) -> pd.DataFrame:
        return to_pandas(query(self.spark, self.folder))

    def sql(self, statement: str) -> pd.DataFrame:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(statement).to_arrow_table().to_pandas()

    def read(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    @cache
    def levels(self) -> dict[tuple[str, int], Raster]:
        return {
            key: Raster.collect(tiles)
            for key, tiles in self.read("raster_tiles").groupby(["layer_name", "zoom"])
        }

    def layer(self, name: str = "dem") -> Raster:
        return self.levels()[name, 18]

    def usable_points(self, distinct: bool = True) -> pd.DataFrame:
        points = self.read("lidar_points")
        points = points[
            (points.x.abs() < HALF_WORLD_M)
            & (points.y.abs() < HALF_WORLD_M)
            & np.isfinite(points.z)
        ]
        points = points.drop_duplicates("point_id") if distinct else points
        tile_col, tile_row = to_cell(points.x, points.y, 10)
        return points.assign(tile_col=tile_col, tile_row=tile_row)


def to_cell(x, y, zoom: int = 18):
    width = CELL_M * 2.0 ** (18 - zoom)
    return np.floor((x + HALF_WORLD_M) / width).astype(np.int64), np.floor(
        (HALF_WORLD_M - y) / width
    ).astype(np.int64)


def to_mercator(lon, lat):
    return 6378137 * np.radians(lon), 6378137 * np.log(
        np.tan(np.pi / 4 + np.radians(lat) / 2)
    )


def to_lon_lat(x, y):
    return np.degrees(x / 6378137), np.degrees(2 * np.arctan(np.exp(y / 6378137))) - 90


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    return pa.table(
        [pa.array(values, dtype) for values, dtype in zip(columns, arrow_schema.types)],
        schema=arrow_schema,
    )


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder, **rows_by_table) -> None:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: pd.DataFrame | DataFrame, expected, atol: float = 1e-7, rtol: float = 1e-12
) -> None:
    """Assert that rows match, ignoring order. `expected` is a pandas DataFrame or a list of tuples."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(list(expected), columns=actual.columns)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    array_cols = [
        name
        for name in actual
        if len(actual) and isinstance(actual[name].iloc[0], np.ndarray)
    ]
    float_cols = [name for name in actual if actual[name].dtype.kind == "f"]
    exact_cols = [name for name in actual if name not in array_cols + float_cols]

    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype(dict.fromkeys(float_cols, float)).reset_index(drop=True)
        sort_keys = pdf[exact_cols].join(pdf[float_cols].clip(-1e300, 1e300).round(4))
        return pdf.loc[sort_keys.sort_values(exact_cols + float_cols).index]

    actual, expected = sort_rows(actual), sort_rows(expected)
    for name in exact_cols:
        np.testing.assert_array_equal(
            actual[name].to_numpy(), expected[name].to_numpy(), err_msg=name
        )
    for name in float_cols + array_cols:
        column_pair = (
            np.stack(pdf[name]) if name in array_cols else pdf[name]
            for pdf in (actual, expected)
        )
        np.testing.assert_allclose(*column_pair, atol=atol, rtol=rtol, err_msg=name)


def assert_same_tiles(
    actual: DataFrame | Raster, expected: Raster, atol: float = 1e-9
) -> None:
    actual = actual if isinstance(actual, Raster) else Raster.collect(actual)
    assert set(actual.tiles) == set(expected.tiles)
    for key, values in expected.tiles.items():
        np.testing.assert_allclose(
            actual.tiles[key], values, atol=atol, rtol=0, err_msg=str(key)
        )


def make_las_bytes(
    points,
    keys=None,
    minor=2,
    point_format=0,
    record_length=20,
    scale=0.001,
    bbox=None,
    text=None,
    tail=b"",
) -> bytes:
    """Encode (x, y, z) points as a LAS file, appending `tail` to each point's coordinates.

    `keys` maps GeoTIFF keys to values, and `text` is a WKT CRS. An unrelated variable-length record precedes them.
    """
    points = np.reshape(np.asarray(points, float), (-1, 3))
    offsets = np.floor(points[0]) if len(points) else np.zeros(3)
    scales = np.array([scale, scale, 0.01])
    vlrs = [struct.pack("<18xHH32x", 7, 5) + b"notes"]
    if text is not None:
        vlrs.append(struct.pack("<18xHH32x", 2112, len(text)) + text)
    if keys is not None:
        entries = [
            (1, 1, 0, len(keys)),
            *((key, 0, 1, value) for key, value in keys.items()),
        ]
        body = b"".join(struct.pack("<4H", *entry) for entry in entries)
        vlrs.append(struct.pack("<18xHH32x", 34735, len(body)) + body)
    header = bytearray(375 if minor == 4 else 227)
    struct.pack_into("<4s20xBB", header, 0, b"LASF", 1, minor)
    point_data_offset = len(header) + sum(map(len, vlrs))
    struct.pack_into(
        "<HIIBH",
        header,
        94,
        len(header),
        point_data_offset,
        len(vlrs),
        point_format,
        record_length,
    )
    struct.pack_into(
        *(("<Q", header, 247) if minor == 4 else ("<I", header, 107)), len(points)
    )
    if bbox is None:
        bbox = (
            np.stack([points.max(axis=0), points.min(axis=0)]).T.ravel()
            if len(points)
            else np.zeros(6)
        )
    struct.pack_into("<12d", header, 131, *scales, *offsets, *bbox)
    quantized = np.rint((points - offsets) / scales).astype(int)
    records = (
        (struct.pack("<3i", *point) + tail).ljust(record_length, b"\xff")
        for point in quantized
    )
    return b"".join([header, *vlrs, *records])


def decode_png_pixels(content: bytes) -> np.ndarray:
    """Decode an unfiltered, palette-based PNG into 0xRRGGBBAA pixels."""
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, position = {}, 8
    while position < len(content):
        (length,) = struct.unpack_from(">I", content, position)
        chunk = content[position + 4 : position + 8 + length]
        assert struct.unpack_from(">I", content, position + 8 + length) == (
            zlib.crc32(chunk),
        )
        chunks[chunk[:4]], position = chunk[4:], position + 12 + length
    width, height = struct.unpack_from(">2I", chunks[b"IHDR"])
    palette = [
        int.from_bytes(chunks[b"PLTE"][3 * n : 3 * n + 3]) << 8 | a
        for n, a in enumerate(chunks[b"tRNS"])
    ]
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert not scanlines[:, 0].any()
    return np.array(palette)[scanlines[:, 1:]]
