"""Resolve the map service's request log against stored tiles.

Requests are heavily skewed towards a few tiles, so they are aggregated per tile before joining where possible.
Other joins use a size-checked broadcast and fall back to salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline_outer,
    lit,
    row_number,
    when,
)

from terrafold.functions.grid import LEVEL_KEYS, LEVEL_TILE_KEYS
from terrafold.functions.tile_paths import parse_tile_path
from terrafold.operators.skew import join_skewed, force_sort_merge_join, filter_by_keys
from terrafold.operators.tiles import filter_by_tiles, summarize
from terrafold.session import materialize


def parse(requests: DataFrame) -> DataFrame:
    """Replace url_path with its parsed layer_name, zoom, tile_col and tile_row, or nulls if it is invalid."""
    # Inlining a single struct blocks predicate pushdown, which would duplicate the regex match in later filters.
    return requests.select("*", inline_outer(array(parse_tile_path("url_path")))).drop(
        "url_path"
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return request_id, client_id and the requested tile, with duplicate log lines removed."""
    return parse(requests.select("request_id", "client_id", "url_path")).distinct()


def compute_tile_demand(requests: DataFrame) -> DataFrame:
    """Count distinct requests and clients per requested tile."""
    valid_requests = deduplicate_requests(requests).where(col("zoom").isNotNull())
    counts = count("*").alias("requests"), count_distinct("client_id").alias("clients")
    return valid_requests.groupBy(*LEVEL_TILE_KEYS).agg(*counts)


def resolve_requests(requests: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each request's tile, status (bad_path, no_layer, no_tile or found) and, if found, data_cells."""
    unique_requests = materialize(deduplicate_requests(requests).drop("client_id"))
    matched_tiles = summarize(
        filter_by_tiles(tiles, unique_requests.select(*LEVEL_TILE_KEYS))
    ).select(*LEVEL_TILE_KEYS, "data_cells")
    levels = tiles.select(*LEVEL_KEYS).distinct().withColumn("has_level", lit(True))
    status = (
        when(col("zoom").isNull(), "bad_path")
        .when(col("has_level").isNull(), "no_layer")
        .when(col("data_cells").isNull(), "no_tile")
        .otherwise("found")
    )
    with_levels = join_skewed(
        unique_requests, levels, LEVEL_KEYS, by=["request_id"], how="left"
    )
    with_tiles = join_skewed(
        with_levels, matched_tiles, LEVEL_TILE_KEYS, by=["request_id"], how="left"
    )
    return with_tiles.select(
        "request_id", *LEVEL_TILE_KEYS, status.alias("status"), "data_cells"
    )


def rank_missing_tiles(requests: DataFrame, tiles: DataFrame, top: int) -> DataFrame:
    """Return the `top` most requested missing tiles for each stored layer, with their demand_rank."""
    missing = compute_tile_demand(requests).join(
        force_sort_merge_join(tiles.select(*LEVEL_TILE_KEYS)),
        LEVEL_TILE_KEYS,
        "left_anti",
    )
    window = Window.partitionBy("layer_name").orderBy(
        desc("requests"), "zoom", "tile_col", "tile_row"
    )
    ranked = filter_by_keys(missing, tiles.select("layer_name")).withColumn(
        "demand_rank", row_number().over(window)
    )
    return ranked.where(col("demand_rank") <= top)
