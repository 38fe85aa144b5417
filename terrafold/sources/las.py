"""Read folders of LAS files into DataFrames, and write points as LAS files.

Headers are read first, a few hundred bytes per file. Points are then read in record ranges, so a file
of any size can be split across tasks without loading all of it into memory.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    substring,
    substring_index,
    when,
)

from terrafold.functions import grid
from terrafold.functions.grid import TILE_KEYS
from terrafold.functions.projection import WEB_MERCATOR
from terrafold.functions.scalars import explode_range, to_millimetres
from terrafold.kernels import las_format
from terrafold.operators.skew import SkewedKeys
from terrafold.session import materialize, task_count
from terrafold.sources.files import (
    list_files,
    resolve_filesystem,
    encode_path_segment,
    write_files,
)
from terrafold.tasks import Output, Record, Rows, map_groups, map_rows

ATTRIBUTES = ("intensity", "return_number", "return_count", "class_code")
RANGE_BYTES = 16 << 20
DECODE_BYTES = 1 << 20
FILE_POINTS = 1_000_000
# Elevations are written as 32-bit millimetre values; real elevations are far below this limit.
MAX_HEIGHT_M = 100_000
_FILES_PER_FOLDER_BITS = 12
_HEADER_SCHEMA = (
    "status string, version string, point_format int, record_length int, num_points long, epsg int, "
    "first_point long, scales array<double>, offsets array<double>, box array<double>"
)


def is_readable() -> Column:
    """Return a predicate matching the header rows of files whose points can be read."""
    return col("status") == las_format.READABLE


def read_headers(spark: SparkSession, folder: str, extended: bool = False) -> DataFrame:
    """Return one row per file under a folder: path, size, status and, for readable files, the header fields.

    status is not_las, short_header, unsupported, truncated or readable, regardless of the file name.
    `extended` adds support for point formats up to 10, text CRS definitions and southern-hemisphere CRSs.
    """
    return materialize(
        with_headers(list_files(spark, folder).select("path", "size"), extended)
    )


def with_headers(files: DataFrame, extended: bool = False) -> DataFrame:
    """Add status and header columns to a DataFrame of file paths and sizes. Supports streaming input."""

    def parse_header(file: Record) -> Output:
        filesystem, path = resolve_filesystem(file.path)
        with filesystem.open_input_file(path) as stream:
            yield las_format.read_header(stream, file.size, extended)

    return map_rows(files, parse_header, _HEADER_SCHEMA, keep=files.columns)


def validate_contents(files: DataFrame) -> DataFrame:
    """Replace `content` with status and num_points. Supports streaming input; only the header leaves the JVM."""

    def parse_header(file: Record) -> Output:
        yield las_format.read_header(io.BytesIO(file.head or b""), file.size)

    passthrough_cols = [name for name in files.columns if name != "content"]
    header_bytes = substring("content", 1, las_format.LONG_HEADER_BYTES).alias("head")
    raw_headers = files.select(
        *passthrough_cols, header_bytes, octet_length("content").alias("size")
    )
    return map_rows(
        raw_headers,
        parse_header,
        "status string, num_points long",
        keep=passthrough_cols,
    )


def read_points(
    headers: DataFrame,
    keep: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
    attributes: bool = False,
) -> DataFrame:
    """Return the header columns in `keep`, then record_no, epsg, x, y and z, for every point in readable files.

    `attributes` appends the columns in `ATTRIBUTES`. Each task decodes up to `DECODE_BYTES` at a time.
    """

    def decode_split(split: Record) -> Output:
        # Each split reads the records that start within its byte range.
        length = split.record_length
        first, end = (
            -(-offset // length) for offset in (split.start, split.start + range_bytes)
        )
        end = min(end, split.num_points)
        batch_size = DECODE_BYTES // length
        for start in range(first, end, batch_size):
            indices = np.arange(start, min(start + batch_size, end))
            records = _read_byte_range(
                split.path, split.first_point + start * length, len(indices) * length
            )
            attrs = (
                las_format.decode_attributes(records, length, split.point_format)
                if attributes
                else {}
            )
            yield {"record_no": indices} | las_format.decode_points(
                records, length, split.scales, split.offsets
            ) | attrs

    splits = _split_into_ranges(
        headers.where(is_readable()),
        col("num_points") * col("record_length"),
        range_bytes,
    )
    attr_ddl = "".join(f", {name} int" for name in ATTRIBUTES if attributes)
    return map_rows(
        splits,
        decode_split,
        f"record_no long, epsg int, x double, y double, z double{attr_ddl}",
        keep=keep,
    )


def read_chunks(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read files, given by path and size, in binary chunks and return rows of path, start and chunk."""
    splits = _split_into_ranges(
        files.select("path", "size"), greatest("size", lit(1)), range_bytes
    )
    return map_rows(
        splits,
        lambda split: [
            {
                "chunk": _read_byte_range(
                    split.path, split.start, min(range_bytes, split.size - split.start)
                )
            }
        ],
        "chunk binary",
        keep=["path", "start"],
    )


def write_tiles(
    points: DataFrame, folder: str, zoom: int, points_per_file: int = FILE_POINTS
) -> DataFrame:
    """Write valid points as LAS files under `<tile_col>_<tile_row>/`, salting skewed tiles across several files."""

    def encode_group(key: Record, rows: Rows) -> Output:
        coordinates = np.stack([rows[name] for name in "xyz"])
        content = las_format.encode_file(
            coordinates.T[np.lexsort(coordinates)], WEB_MERCATOR
        )
        yield {
            "path": f"{key.tile_col}_{key.tile_row}/part-{key.share:05d}.las",
            "content": content,
        }

    binned = points.withColumns(grid.point_to_tile(zoom)).withColumns(
        {n: to_millimetres(col(n)) for n in "xyz"}
    )
    salted = (
        SkewedKeys(binned, TILE_KEYS, points_per_file)
        .deal(binned, by=["point_id"])
        .select(*TILE_KEYS, "share", *"xyz")
    )
    return write_files(
        map_groups(
            salted,
            [*TILE_KEYS, "share"],
            encode_group,
            "path string, content binary",
            keep=TILE_KEYS,
        ),
        folder,
    )


def tile_of_file() -> dict[str, Column]:
    """Extract the tile key from the path of a file written by `write_tiles`."""
    return {
        name: regexp_extract("path", r"/(\d+)_(\d+)/[^/]+$", n).cast("long")
        for n, name in enumerate(TILE_KEYS, 1)
    }


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write a table of file_id, file_name and content as individual files under a folder.

    Null content produces an empty file in a separate subfolder, so it is not mistaken for a real file.
    """
    prefix = when(col("content").isNull(), "missing").otherwise("files")
    subfolder = shiftright("file_id", _FILES_PER_FOLDER_BITS)
    path = format_string(
        "%s-%d/%d_%s", prefix, subfolder, "file_id", encode_path_segment("file_name")
    )
    write_files(archive.select(path.alias("path"), "content"), folder)


def has_archived_content() -> Column:
    """Return a predicate matching the paths that `unpack_archive` wrote for non-null content."""
    return substring_index("path", "/", -2).startswith("files-")


def archived_file_id() -> Column:
    """Extract the file_id from the path of a file written by `unpack_archive`."""
    return substring_index(substring_index("path", "/", -1), "_", 1).cast("long")


def _split_into_ranges(files: DataFrame, length: Column, range_bytes: int) -> DataFrame:
    splits = files.withColumn(
        "start", explode_range(lit(0).cast("long"), length - 1, range_bytes)
    )
    return splits.repartition(task_count(files.sparkSession), "path", "start")


def _read_byte_range(uri: str, start: int, length: int) -> bytes:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read_at(length, start)
