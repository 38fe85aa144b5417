"""Reconcile a catalog's attributes with its stored tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from terrafold.functions.attributes import histogram_buckets, metadata_bounds
from terrafold.functions.grid import LEVEL_KEYS
from terrafold.operators.colors import ramp_name
from terrafold.operators.layout import BOUNDS_COLUMNS, describe_levels
from terrafold.operators.skew import broadcast_if_small, force_sort_merge_join
from terrafold.operators.tiles import summarize, summarize_levels


def _is_metadata() -> Column:
    return col("attr_name") == "metadata"


def list_layers(tiles: DataFrame, attributes: DataFrame) -> DataFrame:
    """Summarize each layer: zoom levels with metadata, stored tile count, histogram availability and colour ramp."""
    metadata_zoom = when(_is_metadata(), col("zoom"))
    is_histogram = (col("attr_name") == "histogram") & (col("zoom") == 0)
    attribute_stats = attributes.groupBy("layer_name").agg(
        count(metadata_zoom).cast("int").alias("zooms"),
        F.min(metadata_zoom).alias("min_zoom"),
        F.max(metadata_zoom).alias("max_zoom"),
        bool_or(is_histogram & histogram_buckets(col("attr_json")).isNotNull()).alias(
            "has_histogram"
        ),
    )
    return (
        attribute_stats.join(
            tiles.groupBy("layer_name").agg(count("*").alias("stored_tiles")),
            "layer_name",
            "full",
        )
        .fillna({"zooms": 0, "stored_tiles": 0, "has_histogram": False})
        .select(
            "layer_name",
            "zooms",
            "min_zoom",
            "max_zoom",
            "stored_tiles",
            "has_histogram",
        )
        .withColumn("ramp_name", ramp_name())
    )


def list_levels(statistics: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count tiles, data cells and attributes for each layer and zoom that has a tile or an attribute."""
    attribute_counts = attributes.groupBy(*LEVEL_KEYS).agg(
        count("*").alias("attributes")
    )
    return (
        summarize_levels(statistics)
        .drop("mean_value")
        .join(attribute_counts, LEVEL_KEYS, "full")
        .fillna(0)
    )


def audit_levels(tiles: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return total, empty and out-of-bounds tile counts and a status for each layer and zoom with tiles or metadata."""
    bounds = metadata_bounds(col("attr_json"))
    metadata = attributes.where(_is_metadata()).select(
        *LEVEL_KEYS, bounds.alias("bounds")
    )
    metadata = metadata.withColumn("valid", col("bounds").isNotNull())
    col_min, row_min, col_max, row_max = (
        col(f"bounds.{name}") for name in BOUNDS_COLUMNS
    )
    in_bounds = col("tile_col").between(col_min, col_max) & col("tile_row").between(
        row_min, row_max
    )
    counts = (
        summarize(tiles)
        .join(broadcast_if_small(metadata, metadata.count()), LEVEL_KEYS, "left")
        .groupBy(*LEVEL_KEYS)
        .agg(
            count("*").alias("tiles"),
            count_if(col("data_cells") == 0).alias("empty_tiles"),
            count_if(~in_bounds).alias("outside"),
        )
    )
    status = (
        when(col("valid").isNull(), "no_metadata")
        .when(~col("valid"), "bad_metadata")
        .when(col("tiles") == 0, "no_tiles")
        .when(col("outside") > 0, "stale_bounds")
        .otherwise("ok")
    )
    tiles_outside = when(col("valid"), col("outside")).alias("tiles_outside")
    levels = counts.join(metadata, LEVEL_KEYS, "full").fillna(0)
    return levels.select(
        *LEVEL_KEYS, "tiles", "empty_tiles", tiles_outside, status.alias("status")
    )


def build_metadata_attributes(tiles: DataFrame) -> DataFrame:
    """Build the metadata attribute for each layer and zoom from its tiles."""
    extent = struct("xmin", "ymin", "xmax", "ymax").alias("extent")
    bounds = struct(*BOUNDS_COLUMNS).alias("bounds")
    metadata_json = to_json(
        struct("crs", "cell_type", "tile_size", "cell_width", extent, bounds)
    )
    return describe_levels(tiles).select(
        *LEVEL_KEYS,
        lit("metadata").alias("attr_name"),
        metadata_json.alias("attr_json"),
    )


def diff_attributes(
    before: DataFrame, upserts: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each attribute's upsert action, its bounds if it is valid metadata, and its JSON if it was kept."""
    join_keys = [*LEVEL_KEYS, "attr_name"]
    for flag_name, attributes in (("existed", before), ("written", upserts)):
        after = after.join(
            force_sort_merge_join(
                attributes.select(*join_keys, lit(True).alias(flag_name))
            ),
            join_keys,
            "left",
        )
    is_kept = col("written").isNull()
    action = (
        when(is_kept, "kept").when(col("existed"), "replaced").otherwise("inserted")
    )
    bounds = when(_is_metadata(), metadata_bounds(col("attr_json")))
    kept_json = when(is_kept, col("attr_json")).alias("kept_json")
    return after.withColumn("bounds", bounds).select(
        *join_keys, action.alias("action"), "bounds.*", kept_json
    )
