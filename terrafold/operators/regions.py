"""Connected-component labelling across tiles, for nodata regions and pools below a water level.

Each tile labels its local components (the `piece` column) and aggregates each to one row. Only components that
touch across a tile boundary enter the graph that merges them into regions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, explode, lit, nanvl

from terrafold.functions import grid
from terrafold.functions.grid import AXIS_CELLS, BASE_ZOOM, TILE_KEYS, TILE_SIZE
from terrafold.kernels.arrays import (
    FOUR_NEIGHBOURS,
    as_grid,
    to_global_cell_columns,
    node_ids,
    shift_grid,
)
from terrafold.kernels.graphs import label_regions
from terrafold.operators.graphs import MAX_TASK_ROWS, with_component
from terrafold.operators.tiles import PaddedTile, map_padded
from terrafold.session import materialize
from terrafold.tasks import Output, Record, map_rows

PIECE_SCHEMA = "tile_col long, tile_row long, piece long, size long, seams array<long>"


class TileComponents:
    """The 4-connected components of a mask within one tile. `places` holds flat cell indices grouped by component."""

    def __init__(self, tile: Record | PaddedTile, mask: np.ndarray):
        self._tile = tile
        self._labels, self._first_places = label_regions(mask)
        cell_indices = np.flatnonzero(mask)
        labels = self._labels.ravel()[cell_indices]
        self.places = cell_indices[np.argsort(labels, kind="stable")]
        self.sizes = np.bincount(labels)
        self._starts = np.cumsum(self.sizes) - self.sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce a grid to one value per component using `ufunc`."""
        return ufunc.reduceat(values.ravel()[self.places], self._starts)

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a grid into one array of cell values per component."""
        return np.split(values.ravel()[self.places], self._starts[1:])

    def columns(self) -> dict:
        """Return the `PIECE_SCHEMA` columns. A seam is a cell edge on the tile boundary, with the same id in both tiles."""
        offsets = np.arange(TILE_SIZE)
        start = np.zeros(TILE_SIZE, int)
        end = np.full(TILE_SIZE, TILE_SIZE)
        seam_cells = to_global_cell_columns(
            self._tile,
            np.r_[start, end, offsets, offsets],
            np.r_[offsets, offsets, start, end],
        )
        seams = 2 * (
            seam_cells["cell_row"] * 2 * AXIS_CELLS + seam_cells["cell_col"]
        ) + np.repeat([0, 1], 2 * TILE_SIZE)
        labels = np.r_[
            self._labels[0], self._labels[-1], self._labels[:, 0], self._labels[:, -1]
        ]
        order = np.argsort(labels, kind="stable")
        seams_by_component = np.split(
            seams[order], np.searchsorted(labels[order], np.arange(len(self)))
        )[1:]
        return {
            "piece": node_ids(self._tile, self._first_places),
            "size": self.sizes,
            "seams": seams_by_component,
        }


def assign_regions(components: DataFrame, max_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Add `region`, the id of the merged region's first cell, to rows of `PIECE_SCHEMA`."""
    components = materialize(components)
    seams = components.select("piece", explode("seams").alias("seam"))
    component_pairs = seams.groupBy("seam").agg(
        F.max("piece").alias("a"), F.min("piece").alias("b")
    )
    edges = component_pairs.where(col("a") != col("b")).select("a", "b").distinct()
    return with_component(
        components.drop("seams"), "piece", edges, max_rows
    ).withColumnRenamed("component", "region")


def find_nodata_components(
    tiles: DataFrame,
    compute_columns: Callable[[PaddedTile, TileComponents], dict],
    schema: str,
    max_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return the nodata components of stored tiles, with their `region` and the columns from `compute_columns`."""

    def label_tile(tile: PaddedTile) -> Output:
        if components := TileComponents(tile, np.isnan(shift_grid(tile.values))):
            yield {**components.columns(), **compute_columns(tile, components)}

    return assign_regions(
        map_padded(tiles, 1, label_tile, f"{PIECE_SCHEMA}, {schema}"), max_rows
    )


def stack_edge_neighbours(padded: np.ndarray) -> np.ndarray:
    """Stack the four edge neighbours of each cell in a tile padded by one cell."""
    return np.stack([shift_grid(padded, *offset) for offset in FOUR_NEIGHBOURS])


def find_nodata_regions(tiles: DataFrame, max_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Summarize each nodata region: first cell, cell and tile counts, enclosure by stored tiles and lowest adjacent z."""

    def compute_boundary_stats(tile: PaddedTile, components: TileComponents) -> dict:
        return {
            "enclosed": components.reduce(
                np.logical_and, stack_edge_neighbours(tile.stored).all(axis=0)
            ),
            "shore": components.reduce(
                np.fmin, np.fmin.reduce(stack_edge_neighbours(tile.values))
            ),
        }

    return (
        find_nodata_components(
            tiles, compute_boundary_stats, "enclosed boolean, shore double", max_rows
        )
        .groupBy(*_first_cell())
        .agg(
            F.sum("size").alias("cells"),
            count_distinct(*TILE_KEYS).alias("tiles"),
            bool_and("enclosed").alias("enclosed"),
            F.min(nanvl("shore", lit(None))).alias("shore_min_z"),
        )
    )


def find_flood_pools(
    tiles: DataFrame,
    level_m: float,
    zoom: int = BASE_ZOOM,
    max_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return the first cell, cell count, maximum depth and volume of each pool of cells strictly below `level_m`."""

    def label_tile(tile: Record) -> Output:
        depth = level_m - as_grid(tile.cells)
        if components := TileComponents(tile, depth > 0):
            yield {
                **components.columns(),
                "deepest": components.reduce(np.maximum, depth),
                "sum": components.reduce(np.add, depth),
            }

    components = map_rows(
        tiles, label_tile, f"{PIECE_SCHEMA}, deepest double, sum double"
    )
    return (
        assign_regions(components, max_rows)
        .groupBy(*_first_cell())
        .agg(
            F.sum("size").alias("cells"),
            F.max("deepest").alias("max_depth_m"),
            (F.sum("sum") * grid.cell_width(zoom) ** 2).alias("volume_m3"),
        )
    )


def _first_cell() -> list[Column]:
    cell = grid.unpack_cell_id("region")
    return [cell["cell_row"].alias("first_row"), cell["cell_col"].alias("first_col")]
