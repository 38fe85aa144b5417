"""Track point counts per tile and acquisition day, handling late and duplicate batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, TILE_KEYS
from terrafold.functions.scalars import utc_day
from terrafold.operators.points import filter_usable
from terrafold.operators.tiles import filter_by_tiles, with_region
from terrafold.streaming.sinks import (
    read_batch_aggregates,
    start_deduplicated_aggregation,
)

_TILE_DAY_KEY = [*TILE_KEYS, "acquired_on"]


def start(points: DataFrame, folder: str) -> list[StreamingQuery]:
    """Start the streaming query that maintains the table read by `read_daily_tile_stats` in `folder`.

    Duplicates fall in the same tile, so each batch is deduplicated only against earlier points in its own tiles.
    """

    def filter_to_batch_tiles(seen_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return filter_by_tiles(seen_df, batch_df.select("region", *TILE_KEYS))

    valid_df = filter_usable(
        points.dropna(subset=["point_id", "acquired_at", "received_at"])
    )
    dedup_keys = ["region", *TILE_KEYS, "point_id"]
    tiled_df = with_region(valid_df.withColumns(grid.point_to_tile(BASE_ZOOM)))
    stream_df = tiled_df.select(
        *dedup_keys, utc_day("acquired_at").alias("acquired_on"), "z", "received_at"
    )
    return [
        start_deduplicated_aggregation(
            stream_df,
            folder,
            dedup_keys,
            filter_to_batch_tiles,
            _TILE_DAY_KEY,
            _build_aggregates(lit(1), "z", "z", "received_at"),
        )
    ]


def read_daily_tile_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current num_points, min_z, max_z and last_received_at per zoom-18 tile and UTC acquisition day."""
    return (
        read_batch_aggregates(spark, folder)
        .groupBy(*_TILE_DAY_KEY)
        .agg(*_build_aggregates("num_points", "min_z", "max_z", "last_received_at"))
    )


def _build_aggregates(
    count_col: Column | str, min_z_col: str, max_z_col: str, received_at_col: str
) -> list[Column]:
    z_bounds = F.min(min_z_col).alias("min_z"), F.max(max_z_col).alias("max_z")
    return [
        F.sum(count_col).alias("num_points"),
        *z_bounds,
        F.max(received_at_col).alias("last_received_at"),
    ]
