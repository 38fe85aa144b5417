"""Column expressions for lines and rings, represented as arrays of (x, y) structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    floor,
    forall,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from terrafold.functions import grid


def shape_invalid_reason(vertices: Column, min_vertices: int) -> Column:
    """Return the validation error for a line or ring (too_few_vertices or bad_vertex), or null if it is valid."""
    in_bounds = forall(
        vertices,
        lambda vertex: coalesce(
            grid.in_world_bounds(vertex["x"], vertex["y"]), lit(False)
        ),
    )
    too_few_vertices = vertices.isNull() | (size(vertices) < min_vertices)
    return when(too_few_vertices, "too_few_vertices").when(~in_bounds, "bad_vertex")


def edges(vertices: Column, closed: bool) -> Column:
    """Return (x0, y0, x1, y1) structs joining consecutive vertices, plus the closing edge if `closed`."""
    num_edges = size(vertices) - (0 if closed else 1)
    next_vertices = F.slice(concat(vertices, F.slice(vertices, 1, 1)), 2, num_edges)

    def make_edge(start: Column, end: Column) -> Column:
        return struct(
            start["x"].alias("x0"),
            start["y"].alias("y0"),
            end["x"].alias("x1"),
            end["y"].alias("y1"),
        )

    return zip_with(F.slice(vertices, 1, num_edges), next_vertices, make_edge)


def filter_edges_by_y_range(
    ring_edges: Column | str, south: Column, north: Column
) -> Column:
    """Return the edges that overlap the inclusive y range from `south` to `north`."""

    def overlaps_range(edge: Column) -> Column:
        return (greatest(edge["y0"], edge["y1"]) >= south) & (
            least(edge["y0"], edge["y1"]) <= north
        )

    return F.filter(ring_edges, overlaps_range)


def edge_crosses_y(y: Column) -> Column:
    """Check whether the edge in columns x0, y0, x1, y1 crosses scanline `y`. A vertex on it counts as south of it."""
    return (col("y0") > y) != (col("y1") > y)


def crossing_x(y: Column) -> Column:
    """Return the x at which the edge in columns x0, y0, x1, y1 crosses scanline `y`, or null if it does not."""
    x0, y0 = col("x0"), col("y0")
    return when(edge_crosses_y(y), x0 + (y - y0) * (col("x1") - x0) / (col("y1") - y0))


def cell_bounding_box(
    vertices: Column, zoom: int, centres_only: bool
) -> dict[str, Column]:
    """Return the range of cells that a shape's bounding box touches or, with `centres_only`, whose centre it covers."""
    west = array_min(vertices["x"])
    east = array_max(vertices["x"])
    south = array_min(vertices["y"])
    north = array_max(vertices["y"])
    first_col, last_col = (floor(grid.col_position(x, zoom)) for x in (west, east))
    first_row, last_row = (floor(grid.row_position(y, zoom)) for y in (north, south))
    if centres_only:
        first_col += (grid.centre_x(first_col, zoom) < west).cast("int")
        last_col -= (grid.centre_x(last_col, zoom) > east).cast("int")
        first_row += (grid.centre_y(first_row, zoom) > north).cast("int")
        last_row -= (grid.centre_y(last_row, zoom) < south).cast("int")
    return {
        "first_col": first_col,
        "first_row": first_row,
        "last_col": last_col,
        "last_row": last_row,
    }
