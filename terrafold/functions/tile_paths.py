"""Parsing of web map tile request paths: /tiles/LAYER/ZOOM/COL/ROW, with an optional suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, struct, when

_TILE_PATH_PATTERN = r"^/tiles/([^/]+)/([0-9]+)/([0-9]+)/([0-9]+)"


def parse_tile_path(path: Column | str) -> Column:
    """Parse a path into a struct of layer_name, zoom, tile_col, tile_row; null unless all three numbers fit int32."""
    zoom, col, row = (
        regexp_extract(path, _TILE_PATH_PATTERN, group).try_cast("int")
        for group in (2, 3, 4)
    )
    tile_key = struct(
        regexp_extract(path, _TILE_PATH_PATTERN, 1).alias("layer_name"),
        zoom.alias("zoom"),
        col.cast("long").alias("tile_col"),
        row.cast("long").alias("tile_row"),
    )
    return when(zoom.isNotNull() & col.isNotNull() & row.isNotNull(), tile_key)
