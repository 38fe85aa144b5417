"""Streaming sinks that write each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from terrafold.operators.skew import force_sort_merge_join
from terrafold.session import materialize, task_count, temporary_settings
from terrafold.sources.manifest import AppendOnlyTable, to_schema_string

MAX_PARTS = 32
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_latest_records(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Read the latest record per key from a table that `write_stream` upserts by `keys`."""
    return get_latest_records(AppendOnlyTable(spark, folder).read(), keys).drop(
        "batch_id"
    )


def write_stream(
    stream_df: DataFrame,
    folder: str,
    keys: Sequence[str] = (),
    then: Callable[[DataFrame, AppendOnlyTable], None] | None = None,
    partitions: Sequence[str] = (),
    order: Sequence[Column | str] = ("batch_id",),
    sift: Callable[[DataFrame, AppendOnlyTable], DataFrame] | None = None,
) -> StreamingQuery:
    """Start writing a stream to the table in `folder`, which also holds the checkpoint used on restart.

    Rows are appended with their batch_id, optionally filtered first by `sift(batch_df, table)`. With `keys`, rows
    are upserted by key; otherwise, small table parts are periodically compacted and sorted by `order`.
    The `then` callback runs after each batch with that batch's rows and the table, and may run again after a
    crash. Streaming state is stored on disk rather than on the heap.
    """
    spark = stream_df.sparkSession
    table = AppendOnlyTable(
        spark, folder, f"{to_schema_string(stream_df)}, batch_id long", partitions
    )
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch:
            # Stateful operators commit their state only if the replayed batch is computed in full.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(
                (sift(batch_df, table) if sift else batch_df).withColumn(
                    "batch_id", lit(batch_id)
                ),
                batch_id,
            )
        if then:
            then(table.read(table.parts[-1:]).where(col("batch_id") == batch_id), table)
        table.compact(
            MAX_PARTS,
            keys or order,
            lambda df: get_latest_records(df, keys) if keys else df,
        )

    with temporary_settings(
        spark,
        {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(task_count(spark))},
    ):
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{folder}/progress"
        )
        return writer.foreachBatch(process_batch).start()


def start_deduplicated_aggregation(
    stream_df: DataFrame,
    folder: str,
    dedup_keys: Sequence[str],
    prune_seen: Callable[[DataFrame, DataFrame], DataFrame],
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> StreamingQuery:
    """Start a query that deduplicates on `dedup_keys` and computes `aggregates` by `group_keys` for each batch.

    Duplicates are detected however late they arrive, without streaming state. Previously seen rows are stored in a
    table partitioned by the first deduplication key, and each batch is anti-joined only against the subset that
    `prune_seen` selects. Read the per-batch results with `read_batch_aggregates`.
    """
    aggregate_table = AppendOnlyTable(
        stream_df.sparkSession,
        f"{folder}/tallies",
        to_schema_string(stream_df.groupBy(*group_keys).agg(*aggregates)),
    )
    aggregate_table.create()

    def deduplicate_batch(
        batch_df: DataFrame, seen_table: AppendOnlyTable
    ) -> DataFrame:
        distinct_df = materialize(batch_df.dropDuplicates(list(dedup_keys)))
        return distinct_df.join(
            force_sort_merge_join(prune_seen(seen_table.read(), distinct_df)),
            list(dedup_keys),
            "left_anti",
        )

    def append_aggregates(new_df: DataFrame, seen_table: AppendOnlyTable) -> None:
        if aggregate_table.last_batch < seen_table.last_batch:
            aggregate_table.append(
                new_df.groupBy(*group_keys).agg(*aggregates), seen_table.last_batch
            )
        aggregate_table.compact(MAX_PARTS, group_keys)

    return write_stream(
        stream_df,
        f"{folder}/seen",
        then=append_aggregates,
        partitions=dedup_keys[:1],
        order=dedup_keys[1:],
        sift=deduplicate_batch,
    )


def read_batch_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `start_deduplicated_aggregation`: one row per grouping key and batch."""
    return AppendOnlyTable(spark, f"{folder}/tallies").read()


def get_latest_records(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the highest batch_id for each key."""
    value_cols = [name for name in changes_df.columns if name not in keys]
    return (
        changes_df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), "batch_id").alias("row"))
        .select(*keys, "row.*")
    )
