"""Apply re-surveyed rectangular patches to a zoom-18 layer. The latest survey takes precedence in each cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, struct, when

from terrafold.functions.grid import AXIS_CELLS, CELL_KEYS, TILE_KEYS
from terrafold.functions.scalars import is_finite
from terrafold.kernels.arrays import as_grid
from terrafold.operators.tiles import CELLS_SCHEMA, with_cell_index
from terrafold.session import task_count
from terrafold.tasks import Output, Record, Rows, map_cogroups

PRECEDENCE_COLUMNS = ["surveyed_at", "patch_id", "z"]


def _validation_error() -> Column:
    n_cols = col("n_cols").cast("long")
    n_rows = col("n_rows").cast("long")
    in_bounds = col("first_col").between(0, AXIS_CELLS - n_cols) & col(
        "first_row"
    ).between(0, AXIS_CELLS - n_rows)
    return (
        when((n_cols <= 0) | (n_rows <= 0), "bad_size")
        .when(col("cells").isNull() | (size("cells") != n_cols * n_rows), "bad_cells")
        .when(~in_bounds, "off_grid")
    )


def invalid(patches: DataFrame) -> DataFrame:
    """Return the patches that fail validation, with a reason: bad_size, bad_cells or off_grid."""
    return patches.withColumn("reason", _validation_error()).dropna(subset="reason")


def extract_cell_updates(patches: DataFrame) -> DataFrame:
    """Return cell keys, surveyed_at, patch_id and z for each finite value in a valid patch. Supports streaming input."""
    # Each patch explodes into thousands of rows, so repartition first to even out any input skew.
    valid_patches = patches.where(_validation_error().isNull()).repartition(
        task_count(patches.sparkSession)
    )
    values = valid_patches.select("*", posexplode("cells").alias("place", "z")).where(
        is_finite(col("z"))
    )
    cell_exprs = (
        "first_col + place % n_cols AS cell_col",
        "first_row + place DIV n_cols AS cell_row",
    )
    return values.selectExpr(*cell_exprs, *PRECEDENCE_COLUMNS)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per cell by surveyed_at (nulls count as oldest), breaking ties by highest patch_id."""
    return (
        updates.groupBy(*CELL_KEYS)
        .agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("winner"))
        .select(*CELL_KEYS, "winner.*")
    )


def upsert_cells(
    tiles: DataFrame, updates: DataFrame, keep_untouched: bool = False
) -> DataFrame:
    """Upsert `updates` (at most one z per cell) and return the affected tiles, creating any that are missing.

    With `keep_untouched`, tiles without updates are included too, so the result is the full layer.
    """

    def apply_updates(_: Record, existing: Rows, tile_updates: Rows) -> Output:
        if len(tile_updates) or keep_untouched:
            cells = as_grid(existing["cells"] if len(existing) else None).ravel()
            cells[tile_updates["place"]] = tile_updates["z"]
            yield {"cells": cells}

    return map_cogroups(
        tiles,
        with_cell_index(updates).select(*TILE_KEYS, "place", "z"),
        TILE_KEYS,
        apply_updates,
        CELLS_SCHEMA,
        keep=TILE_KEYS,
    )
