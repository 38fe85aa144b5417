"""Distributed listing and writing of plain files from Spark tasks."""

from __future__ import annotations

import posixpath
import uuid
from functools import cache

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)

from terrafold import storage
from terrafold.session import materialize, task_count
from terrafold.tasks import Output, Record, map_rows

LISTING_SCHEMA = "path string, size long, modified_at timestamp"
_TEMP_PREFIX = "_temporary-"
_MAX_NAME_BYTES = 200


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, f"{root.rstrip('/')}/{path}"


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def encode_path_segment(name: Column | str) -> Column:
    """Encode a name as one safe path segment. Ordinary names are unchanged, and distinct names stay distinct."""
    escaped = col(name) if isinstance(name, str) else name
    for character in "%/\\:\0":
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    escaped = regexp_replace(escaped, r"^\.", "%2E")
    has_valid_length = octet_length(escaped).between(1, _MAX_NAME_BYTES)
    return when(has_valid_length, escaped).otherwise(concat(lit("%%"), sha2(name, 256)))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, `size` and `modified_at` for every file under a folder, listing subfolders in parallel.

    Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
    but every file in a delivery must be accounted for.
    """

    def list_entries(uri: str, recursive: bool) -> Output:
        filesystem, path = resolve_filesystem(uri)
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
        entries = [
            entry
            for entry in entries
            if entry.is_file
            or not (recursive or entry.base_name.startswith(_TEMP_PREFIX))
        ]
        yield {
            "path": [uri + entry.path[len(path) :] for entry in entries],
            "size": [entry.size for entry in entries],
            "modified_at": [entry.mtime for entry in entries],
        }

    def expand_subfolder(entry: Record) -> Output:
        return list_entries(entry.path, recursive=True) if entry.size is None else [{}]

    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    root = spark.range(1, numPartitions=1).select(
        lit(storage.qualify_path(spark, folder)).alias("path")
    )
    root_entries = map_rows(
        root, lambda row: list_entries(row.path, recursive=False), LISTING_SCHEMA
    )
    return map_rows(
        root_entries.repartition(task_count(spark), "path"),
        expand_subfolder,
        LISTING_SCHEMA,
    )


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's `content` to its relative `path` under a folder, and return the rows without content.

    Files are written to a temporary path and then moved, so a failed or retried task never leaves a partial file.
    """
    spark = files.sparkSession
    folder = storage.qualify_path(spark, folder)
    folder_manager = storage.FolderManager(spark)
    temp_folder = folder_manager.new(f"{folder}/{_TEMP_PREFIX}")

    def write_file(file: Record) -> Output:
        filesystem, target_path = resolve_filesystem(f"{folder}/{file.path}")
        temp_path = resolve_filesystem(f"{temp_folder}/{uuid.uuid4().hex}")[1]
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(file.content or b"")
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(temp_path, target_path)
        yield {"size": len(file.content or b"")}

    storage.create_folder(spark, temp_folder)
    try:
        return materialize(
            map_rows(
                files,
                write_file,
                "size long",
                keep=[c for c in files.columns if c != "content"],
            )
        )
    finally:
        folder_manager.release(temp_folder)
