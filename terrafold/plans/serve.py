"""Job: render stored tiles as `layer/zoom/column/row.png`, ready for any static web server."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, substring_index

from terrafold.functions.grid import LEVEL_TILE_KEYS, TILE_KEYS
from terrafold.operators import colors, requests
from terrafold.operators.skew import force_sort_merge_join
from terrafold.session import materialize
from terrafold.sources.catalog import Catalog
from terrafold.sources.files import list_files, encode_path_segment, write_files


def serve_requests(
    catalog: Catalog, request_log: DataFrame, ramps: DataFrame, output_folder: str
) -> DataFrame:
    """Write an image for each stored tile in the request log, and return one row per image.

    Invalid paths, missing tiles and layers without a histogram are skipped without raising an error.
    """
    requested_tiles = materialize(
        requests.compute_tile_demand(request_log).drop("clients")
    )
    tiles = catalog.scan(only=requested_tiles.select(*LEVEL_TILE_KEYS))
    images = _write_tile_images(
        colors.render(tiles, colors.build_color_maps(catalog.attributes(), ramps)),
        output_folder,
    )
    return images.join(
        force_sort_merge_join(requested_tiles), LEVEL_TILE_KEYS
    ).withColumn("ramp_name", colors.ramp_name())


def seed_cache(
    tiles: DataFrame, attributes: DataFrame, ramps: DataFrame, output_folder: str
) -> DataFrame:
    """Write an image for each tile with data, overwriting any existing one, and return one row per image."""
    images = colors.render(tiles, colors.build_color_maps(attributes, ramps))
    return _write_tile_images(images.where(col("opaque_pixels") > 0), output_folder)


def stale_images(seeded: DataFrame, output_folder: str) -> DataFrame:
    """Return the `path` of each cached image missing from the `seed_cache` result: its tile is deleted or empty."""
    images = list_files(seeded.sparkSession, output_folder).where(
        col("path").rlike(r"(/\d+){3}\.png$")
    )
    keyed_images = images.select("path", substring_index("path", "/", -4).alias("name"))
    return keyed_images.join(
        force_sort_merge_join(seeded.select(col("path").alias("name"))),
        "name",
        "left_anti",
    ).select("path")


def _write_tile_images(images: DataFrame, folder: str) -> DataFrame:
    path = format_string(
        "%s/%d/%d/%d.png", encode_path_segment("layer_name"), "zoom", *TILE_KEYS
    )
    return write_files(images.withColumn("path", path), folder)
