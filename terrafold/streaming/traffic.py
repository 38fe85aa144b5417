"""Hourly map traffic, split into hits, misses and bad paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, when
from pyspark.sql.streaming import StreamingQuery

from terrafold.functions.grid import LEVEL_TILE_KEYS
from terrafold.functions.scalars import utc_day, utc_hour
from terrafold.operators.requests import parse
from terrafold.operators.skew import broadcast_if_small, filter_by_keys
from terrafold.streaming.sinks import (
    read_batch_aggregates,
    start_deduplicated_aggregation,
)

_HOUR_STATUS_KEY = ["hour_start", "status"]


def start(requests: DataFrame, tiles: DataFrame, folder: str) -> list[StreamingQuery]:
    """Start the streaming query that maintains the table read by `read_hourly_traffic` in `folder`.

    Requests are classified by joining to `tiles`. Distinct counts are not additive across batches, so each request
    is unpivoted into a request ID row and a client ID row, which are deduplicated and counted per hour and status.
    """

    def filter_to_batch_hours(seen_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return filter_by_keys(seen_df, batch_df.select("day", "hour_start"))

    stored_tiles_df = tiles.select(*LEVEL_TILE_KEYS, lit(True).alias("is_stored"))
    status = (
        when(col("zoom").isNull(), "bad_path")
        .when(col("is_stored"), "found")
        .otherwise("missing")
    )
    unpivot_expr = stack(
        lit(2), lit(True), "request_id", lit(False), "client_id"
    ).alias("is_request", "id")
    ids_df = (
        parse(requests.dropna(subset="requested_at"))
        .join(
            broadcast_if_small(stored_tiles_df, stored_tiles_df.count()),
            LEVEL_TILE_KEYS,
            "left",
        )
        .withColumns(
            {
                "day": utc_day("requested_at"),
                "hour_start": utc_hour("requested_at"),
                "status": status,
            }
        )
        .select("day", *_HOUR_STATUS_KEY, unpivot_expr)
        .dropna(subset="id")
    )
    counts = count_if("is_request").alias("requests"), count_if(
        ~col("is_request")
    ).alias("clients")
    return [
        start_deduplicated_aggregation(
            ids_df,
            folder,
            ids_df.columns,
            filter_to_batch_hours,
            _HOUR_STATUS_KEY,
            counts,
        )
    ]


def read_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current distinct request and client counts per UTC hour and status (found, missing or bad_path)."""
    totals = (F.sum(name).alias(name) for name in ("requests", "clients"))
    return read_batch_aggregates(spark, folder).groupBy(*_HOUR_STATUS_KEY).agg(*totals)
