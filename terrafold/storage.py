"""File utilities for any Hadoop file system configured in the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file fully into memory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError if the target already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(target)
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


class FolderManager:
    """Allocates unique folders and handles all folder deletion. An instance only deletes what it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate a unique path that starts with `prefix`."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def release(self, folder: str) -> None:
        """Delete a folder recursively if this instance allocated it or one of its ancestors."""
        is_managed = any(f"{folder}/".startswith(f"{root}/") for root in self._made)
        if is_managed and ".." not in folder.split("/"):
            filesystem, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            filesystem.delete(hadoop_path, True)
