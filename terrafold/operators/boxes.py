"""Spatial joins between bounding boxes of any size and the tiles they overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
)

from terrafold.functions.grid import BASE_ZOOM, TILE_KEYS, TILE_BITS, TILE_SIZE
from terrafold.functions.scalars import explode_range
from terrafold.operators.skew import SkewedKeys, force_sort_merge_join

BOX_COLUMNS = ["first_col", "first_row", "last_col", "last_row"]
TILES_PER_KEY = 4096
_SCALE_BITS = 3
_BLOCK_KEYS = ["scale", "block_col", "block_row"]


def crop_to_tiles(boxes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return one row per overlapping box and existing tile, with the tile key and the box clipped to that tile.

    A box is the inclusive range of cells from first_col, first_row to last_col, last_row. Keys in `tiles` must
    be unique. The box coordinates are scanned twice.
    """
    tile_col = col("tile_col")
    tile_row = col("tile_row")
    clipped_bounds = {
        "first_col": greatest("first_col", tile_col * TILE_SIZE),
        "first_row": greatest("first_row", tile_row * TILE_SIZE),
        "last_col": least("last_col", (tile_col + 1) * TILE_SIZE - 1),
        "last_row": least("last_row", (tile_row + 1) * TILE_SIZE - 1),
    }
    return (
        join_candidate_tiles(boxes, tiles)
        .select(*boxes.columns, *TILE_KEYS)
        .withColumns(clipped_bounds)
        .where(
            (col("first_col") <= col("last_col"))
            & (col("first_row") <= col("last_row"))
        )
    )


def join_candidate_tiles(boxes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join each box to the tiles in the few blocks that cover it, on a grid scaled to the size of the box.

    The cost of a very large box therefore depends only on the tiles that exist. Tiles are indexed only at scales
    used by some box, and blocks with more than `TILES_PER_KEY` tiles are salted into buckets of that size.
    """
    longest_side = greatest(
        col("last_col") - col("first_col"), col("last_row") - col("first_row")
    )
    scale = (
        floor(log2(greatest(longest_side / TILE_SIZE, lit(1.0))) / _SCALE_BITS)
        * _SCALE_BITS
    )
    boxes_with_scale = boxes.withColumn(
        "scale", least(scale, lit(BASE_ZOOM)).cast("int")
    )
    scales = boxes_with_scale.agg(collect_set("scale")).first()[0] or [0]

    def to_block(col_name: str, extra_bits: int = 0) -> Column:
        return expr(f"shiftright({col_name}, scale + {extra_bits})")

    box_blocks = boxes_with_scale.withColumn(
        "block_col",
        explode_range(
            to_block("first_col", TILE_BITS), to_block("last_col", TILE_BITS)
        ),
    )
    box_blocks = box_blocks.withColumn(
        "block_row",
        explode_range(
            to_block("first_row", TILE_BITS), to_block("last_row", TILE_BITS)
        ),
    )
    tile_blocks = tiles.select(*TILE_KEYS, explode(lit(scales)).alias("scale"))
    tile_blocks = tile_blocks.withColumns(
        {"block_col": to_block("tile_col"), "block_row": to_block("tile_row")}
    )
    if 4 ** max(scales) <= TILES_PER_KEY:
        return box_blocks.join(force_sort_merge_join(tile_blocks), _BLOCK_KEYS)
    return SkewedKeys(tile_blocks, _BLOCK_KEYS, TILES_PER_KEY).join(
        tile_blocks, box_blocks, by=TILE_KEYS
    )
