"""Segmentation of rivers into reaches along their course, handling bends, branches and confluences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, least, struct

from terrafold.functions import grid
from terrafold.functions.grid import CELL_KEYS, TILE_KEYS, TILE_CELLS, TILE_SIZE
from terrafold.functions.scalars import named
from terrafold.kernels.arrays import (
    EIGHT_NEIGHBOURS,
    to_global_cell_columns,
    shift_grid,
)
from terrafold.kernels.graphs import UNREACHED, propagate_distances
from terrafold.operators import distances
from terrafold.operators.graphs import MAX_TASK_ROWS, MINIMUM, NO_NODE, accumulate_paths
from terrafold.operators.regions import PIECE_SCHEMA, TileComponents, assign_regions
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.tiles import (
    PaddedTile,
    from_cells,
    map_padded,
    map_padded_with,
)
from terrafold.session import materialize, materialize_and_count
from terrafold.tasks import Output, Rows

REACH_STEPS = 24


def assign_reaches(cells: DataFrame, max_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Return `steps`, `toward` and `reach` for river cells, given one cell per river flagged `is_outlet`.

    `steps` is the distance to the outlet, and `toward` is the id of the next cell on that path, or `NO_NODE`.
    A reach is a connected component of cells whose distances fall in the same bucket of width `REACH_STEPS`, so it
    spans its river from bank to bank. It is identified by its first cell.
    """

    def compute_outlet_distances(
        tile: PaddedTile, known_distances: np.ndarray | int
    ) -> np.ndarray:
        return propagate_distances(
            ~np.isnan(tile.values), np.where(tile.values == 1, 0, known_distances)
        )

    def estimate_distances(tile: PaddedTile) -> Output:
        return distances.estimates(
            tile, ~np.isnan(tile.values), compute_outlet_distances(tile, UNREACHED)
        )

    def split_into_components(tile: PaddedTile, boundary_distances: Rows) -> Output:
        padded_steps = compute_outlet_distances(
            tile,
            distances.build_known_distance_grid(
                tile, tile.values.shape, 1, boundary_distances
            ),
        )
        steps = shift_grid(padded_steps)
        direction = np.argmin(
            [shift_grid(padded_steps, *offset) for offset in EIGHT_NEIGHBOURS], axis=0
        )
        next_cell = to_global_cell_columns(
            tile,
            *(
                np.indices((TILE_SIZE, TILE_SIZE))
                + np.transpose(EIGHT_NEIGHBOURS)[:, direction]
            ),
        )
        next_cell_id = np.where(steps > 0, grid.cell_id(**next_cell), NO_NODE)
        attributes = {
            "place": np.arange(TILE_CELLS),
            "steps": steps,
            "toward": next_cell_id,
        }
        # Neighbours differ by at most one step, so two buckets of the same parity are never adjacent.
        for parity in (0, 1):
            if components := TileComponents(
                tile, (steps < UNREACHED) & (steps // REACH_STEPS % 2 == parity)
            ):
                columns = components.columns() | {
                    name: components.split(values)
                    for name, values in attributes.items()
                }
                yield columns | {
                    "seams": [2 * seams + parity for seams in columns["seams"]]
                }

    tiles = materialize(
        from_cells(
            cells.select(*CELL_KEYS, col("is_outlet").cast("double")), "is_outlet"
        )
    )
    boundary_distances = distances.resolve_boundary_distances(
        map_padded(tiles, 1, estimate_distances, distances.ESTIMATE_SCHEMA)
    )
    schema = f"{PIECE_SCHEMA}, place array<int>, steps array<int>, toward array<long>"
    components = map_padded_with(
        tiles, 1, boundary_distances, split_into_components, schema
    )
    labelled_cells = assign_regions(components, max_rows).select(
        "region", *TILE_KEYS, inline(arrays_zip("place", "steps", "toward"))
    )
    return labelled_cells.select(
        *named(grid.flat_index_to_cell()),
        "steps",
        "toward",
        col("region").alias("reach"),
    )


def enforce_monotonic_levels(
    cells: DataFrame, caps: DataFrame, max_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return the highest `upper_z` and `lower_z` per `reach` that neither rise downstream nor exceed its `cap`.

    `cells` is the materialized result of `assign_reaches`. A running minimum is propagated down a tree that links
    each reach to one downstream reach. Where a river splits around an island, the branch missing from the tree is
    capped and the propagation is repeated.
    """
    downstream = cells.select(
        grid.cell_id(*map(col, CELL_KEYS)).alias("toward"), col("reach").alias("below")
    )
    crossings = (
        cells.select("reach", "steps", "toward")
        .join(force_sort_merge_join(downstream), "toward")
        .where("reach != below")
    )
    edges = materialize(
        crossings.groupBy("reach", "below").agg(F.min("steps").alias("steps"))
    )
    tree = edges.groupBy("reach").agg(
        F.min(struct("steps", "below"))["below"].alias("next")
    )
    nodes = caps.join(force_sort_merge_join(tree), "reach", "left").selectExpr(
        "reach AS node", f"coalesce(next, {NO_NODE}) AS next", "cap AS weight"
    )
    while True:
        levels = materialize(accumulate_paths(nodes, max_rows, MINIMUM))
        edge_levels = edges.join(
            force_sort_merge_join(
                levels.selectExpr("node AS reach", "total AS upper_z")
            ),
            "reach",
        )
        edge_levels = edge_levels.join(
            force_sort_merge_join(
                levels.selectExpr("node AS below", "total AS lower_z")
            ),
            "below",
        )
        edge_levels, violation_count = materialize_and_count(
            edge_levels, "lower_z > upper_z"
        )
        if not violation_count:
            break
        inflows = edge_levels.groupBy(col("below").alias("node")).agg(
            F.min("upper_z").alias("inflow_z")
        )
        nodes = levels.join(force_sort_merge_join(inflows), "node", "left").withColumn(
            "weight", least("total", "inflow_z")
        )
    outflows = edge_levels.groupBy(col("reach").alias("node")).agg(
        F.max("lower_z").alias("lower_z")
    )
    reach_levels = levels.join(force_sort_merge_join(outflows), "node", "left")
    return reach_levels.selectExpr(
        "node AS reach", "total AS upper_z", "coalesce(lower_z, total) AS lower_z"
    )
