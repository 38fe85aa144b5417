"""Reusable SQL fragments for the query modules."""

HALF_WORLD_M = "20037508.342789244e0"
# Parquet statistics exclude NaN, so DuckDB may optimise away a range predicate it assumes is true for a whole file.
IS_VALID_POINT = f"isfinite(x) AND isfinite(y) AND isfinite(z) AND abs(x) < {HALF_WORLD_M} AND abs(y) < {HALF_WORLD_M}"
VALID_POINTS = f"(SELECT * FROM lidar_points WHERE {IS_VALID_POINT})"
DISTINCT_POINTS = f"(SELECT DISTINCT * FROM {VALID_POINTS})"
FINITE_VALUES = "list_filter(cells, lambda v: isfinite(v))"
LAYER_VALUES = (
    f"(SELECT layer_name, zoom, unnest({FINITE_VALUES}) AS v FROM raster_tiles)"
)
RAMP = "CASE WHEN contains(layer_name, 'viewshed') THEN 'inferno' ELSE 'viridis' END"


def width(zoom) -> str:
    """Return an expression for the cell width in metres at the given zoom."""
    return f"(2 * {HALF_WORLD_M} / (256 * pow(2, {zoom})))"


def cell(zoom: int, col_alias: str = "cell_col", row_alias: str = "cell_row") -> str:
    """Return SELECT expressions for the column and row of the cell containing (x, y)."""
    return f"floor((x + {HALF_WORLD_M}) / {width(zoom)})::BIGINT AS {col_alias}, floor(({HALF_WORLD_M} - y) / {width(zoom)})::BIGINT AS {row_alias}"


def tile(zoom: int = 18) -> str:
    """Return SELECT expressions for the column and row of the tile containing (x, y)."""
    return cell(zoom - 8, "tile_col", "tile_row")


def centre_x(col: str = "cell_col", zoom: int = 18) -> str:
    """Return an expression for the projected x coordinate of a cell's centre."""
    return f"(({col} + 0.5e0) * {width(zoom)} - {HALF_WORLD_M})"


def centre_y(row: str = "cell_row", zoom: int = 18) -> str:
    """Return an expression for the projected y coordinate of a cell's centre."""
    return f"({HALF_WORLD_M} - ({row} + 0.5e0) * {width(zoom)})"


def tiles(layer_name: str = "dem", zoom: int = 18) -> str:
    """Return a subquery selecting a layer's stored tiles at the given zoom."""
    return f"(SELECT tile_col, tile_row, cells FROM raster_tiles WHERE layer_name = '{layer_name}' AND zoom = {zoom})"


def cells(layer_name: str = "dem", zoom: int = 18) -> str:
    """Return a subquery that explodes a layer's tiles at `zoom` into (cell_col, cell_row, z), excluding nodata."""
    return f"""(
        SELECT tile_col * 256 + i % 256 AS cell_col, tile_row * 256 + i // 256 AS cell_row, z
        FROM (SELECT tile_col, tile_row, unnest(range(65536)) AS i, unnest(cells) AS z FROM {tiles(layer_name, zoom)})
        WHERE isfinite(z))"""


def bilinear(
    positions: str, alias: str, layer_name: str = "dem", zoom: int = 18
) -> str:
    """Return a subquery that adds the layer's bilinearly interpolated value at (x, y) as `alias`.

    The result has one row per distinct row of `positions`. Rows that cannot be interpolated are dropped.
    """
    return f"""(
        SELECT p.* EXCLUDE (u, v, c, r), sum((1 - abs(u - c)) * (1 - abs(v - r)) * d.z) AS {alias}
        FROM (
            SELECT *, floor(u)::BIGINT + unnest([0, 1, 0, 1]) AS c, floor(v)::BIGINT + unnest([0, 0, 1, 1]) AS r
            FROM (
                SELECT *, (x + {HALF_WORLD_M}) / {width(zoom)} - 0.5 AS u, ({HALF_WORLD_M} - y) / {width(zoom)} - 0.5 AS v
                FROM {positions} WHERE abs(x) < {HALF_WORLD_M} AND abs(y) < {HALF_WORLD_M})) p
        JOIN {cells(layer_name, zoom)} d ON d.cell_col = c AND d.cell_row = r
        GROUP BY ALL HAVING count(*) = 4)"""


def label(column: str) -> str:
    """Return an expression that trims and lowercases a free-text label, mapping null or blank to 'unknown'."""
    return f"coalesce(nullif(lower(trim({column}, ' ')), ''), 'unknown')"


def is_valid(geometry: str, min_vertices: int) -> str:
    """Return a predicate checking that a ring or line has at least `min_vertices` vertices, all within bounds."""
    valid_vertices = f"list_filter({geometry}, lambda p: abs(p.x) < {HALF_WORLD_M} AND abs(p.y) < {HALF_WORLD_M})"
    return f"coalesce(len({geometry}) >= {min_vertices} AND len({valid_vertices}) = len({geometry}), false)"


def utc_day(timestamp: str) -> str:
    """Return an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def nearest_rank_percentile(value: str, percent: int) -> str:
    """Return an aggregate expression for the non-null value at rank ceil(percent * n / 100)."""
    return f"list_sort(list({value}) FILTER ({value} IS NOT NULL))[({percent} * count({value}) + 99) // 100]"


REQUESTS = """(
    WITH matched AS (
        SELECT DISTINCT *,
            regexp_extract(url_path, '^/tiles/([^/]+)/([0-9]+)/([0-9]+)/([0-9]+)', ['layer', 'z', 'c', 'r']) AS found
        FROM tile_requests),
    numbered AS (
        SELECT *, try_cast(found.z AS INT) AS z, try_cast(found.c AS INT) AS c, try_cast(found.r AS INT) AS r
        FROM matched)
    SELECT request_id, client_id, requested_at, if(ok, found.layer, NULL) AS layer_name, if(ok, z, NULL) AS zoom,
        if(ok, c, NULL)::BIGINT AS tile_col, if(ok, r, NULL)::BIGINT AS tile_row
    FROM (SELECT *, z IS NOT NULL AND c IS NOT NULL AND r IS NOT NULL AS ok FROM numbered))"""

CLASS_BREAKS = """(
    WITH buckets AS (
        SELECT layer_name, unnest(json_extract(try_cast(attr_json AS JSON), '$.buckets[*]')) AS bucket
        FROM layer_attributes WHERE attr_name = 'histogram' AND zoom = 0),
    sound AS (
        SELECT layer_name, try_cast(bucket->>'value' AS DOUBLE) AS v, try_cast(bucket->>'count' AS BIGINT) AS n
        FROM buckets
        QUALIFY bool_and(coalesce(json_type(bucket, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(bucket, '$.count') = 'UBIGINT' AND n > 0, false)) OVER (PARTITION BY layer_name)),
    running AS (
        SELECT *, sum(n) OVER (PARTITION BY layer_name ORDER BY v) AS reached,
            sum(n) OVER (PARTITION BY layer_name) AS total
        FROM sound)
    SELECT layer_name, k::INT AS class_no, min(v) AS break_value
    FROM (SELECT *, unnest(range(1, 21)) AS k FROM running) WHERE 20 * reached >= k * total GROUP BY ALL)"""
