"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from terrafold import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_BYTES = 128 << 20

# The settings below only affect performance and resource usage, never results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column operation costs more than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Observed row counts arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
}
# Spark's defaults assume small rows, but a tile is 0.5 MB and compresses up to 40x. Keep the default Arrow batch
# size: with batches of a few MB, the Python worker's socket buffers can fill in both directions and deadlock.
TILE_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_tuned_sessions: weakref.WeakSet = weakref.WeakSet()


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for tiles and points. The master comes from `settings` or spark-submit."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    tune_for_tiles(spark)
    return spark


def tune_for_tiles(spark: SparkSession) -> None:
    """Apply `TILE_SETTINGS` once per session, without overriding explicit settings. Called by the tile readers."""
    if spark not in _tuned_sessions:
        for key, value in TILE_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _tuned_sessions.add(spark)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, except that each file is read unsplit into its own partition."""
    session = spark.newSession()
    overrides = {
        "spark.sql.files.maxPartitionBytes": "64g",
        "spark.sql.files.openCostInBytes": "64g",
    }
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def task_count(spark: SparkSession, size: int = 0) -> int:
    """Return the shuffle partition count for a compute-heavy stage, which AQE would coalesce by data size alone.

    Given the in-memory `size` in bytes, each task gets at most about `TASK_BYTES`, so it can sort without spilling.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        int(shuffle_partitions or 0),
        spark.sparkContext.defaultParallelism,
        -(-size // TASK_BYTES),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if no checkpoint directory is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="terrafold-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return storage.qualify_path(
        spark, f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_measure(
    frame: DataFrame, **measures: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with the SQL aggregates in `measures`, observed in the same pass."""
    observation = Observation()
    aggregates = (
        expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()
    )
    return materialize(frame.observe(observation, *aggregates)), observation.get


def materialize_and_count(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with the count of rows matching a SQL condition (all rows by default)."""
    checkpointed, metrics = materialize_and_measure(
        frame, matches=f"count_if({condition})"
    )
    return checkpointed, metrics["matches"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so their Spark jobs can use idle cores, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    # A package imported from an archive has already been distributed by spark-submit.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        storage.create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)
