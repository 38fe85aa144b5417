"""Measure height offsets between overlapping flight lines and compute the vertical shifts that correct them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftright,
    sqrt,
    xxhash64,
)

from terrafold.functions import grid
from terrafold.functions.grid import CELL_KEYS
from terrafold.functions.scalars import named
from terrafold.operators import linear
from terrafold.operators.skew import SkewedKeys, force_sort_merge_join
from terrafold.session import materialize
from terrafold.tasks import Output, Record, Rows, map_groups

LINE_KEY = "flight_line_id"
LINES_PER_SALT_BUCKET = 128
_BLOCK_BITS = 6
_BLOCK_KEYS = ["block_col", "block_row"]


def compute_line_heights(ground_points: DataFrame, zoom: int) -> DataFrame:
    """Return the mean `height` of each flight line's points in each cell."""
    line_points = ground_points.where(col(LINE_KEY).isNotNull())
    return materialize(
        line_points.groupBy(LINE_KEY, *named(grid.point_to_cell(zoom))).agg(
            avg("z").alias("height")
        )
    )


def offsets(
    heights: DataFrame, min_cells: int, lines_per_bucket: int = LINES_PER_SALT_BUCKET
) -> DataFrame:
    """Return the mean and RMS height difference for each pair line_a < line_b with at least `min_cells` shared cells.

    Pairs are never expanded per cell. Each block of cells is pivoted into a line-by-cell matrix and yields one row
    of sums per pair. The lines in a skewed block are split into salt buckets, and each task compares two buckets.
    """

    def compare_line_pairs(key: Record, rows: Rows) -> Output:
        lines, first_row, line_idx = np.unique(
            rows[LINE_KEY], return_index=True, return_inverse=True
        )
        cells, cell_idx = np.unique(
            grid.cell_id(rows["cell_col"], rows["cell_row"]), return_inverse=True
        )
        matrix = np.full((len(lines), len(cells)), np.nan)
        salts = rows["own_share"][first_row]
        matrix[line_idx, cell_idx] = rows["height"]
        for a in range(len(lines) - 1):
            # Process each pair only in the task whose two salt buckets match those of its lines.
            b = (
                a
                + 1
                + np.flatnonzero(
                    salts[a + 1 :] + salts[a] == key.low_share + key.high_share
                )
            )
            dz = matrix[a] - matrix[b]
            sums = {
                "n": (~np.isnan(dz)).sum(axis=1),
                "dz": np.nansum(dz, axis=1),
                "dz2": np.nansum(dz**2, axis=1),
            }
            yield {"line_a": lines[a], "line_b": lines[b], **sums}

    blocks = heights.withColumns(
        {
            block_key: shiftright(cell_key, _BLOCK_BITS)
            for block_key, cell_key in zip(_BLOCK_KEYS, CELL_KEYS)
        }
    )
    skewed_keys = SkewedKeys(
        blocks.select(*_BLOCK_KEYS, LINE_KEY).distinct(), _BLOCK_KEYS, lines_per_bucket
    )
    salted = skewed_keys.replicate(
        skewed_keys.deal(blocks, [LINE_KEY]).withColumnRenamed("share", "own_share")
    )
    salt_columns = {
        "low_share": least("own_share", "share"),
        "high_share": greatest("own_share", "share"),
    }
    schema = "line_a long, line_b long, n long, dz double, dz2 double"
    return (
        map_groups(
            salted.withColumns(salt_columns),
            [*_BLOCK_KEYS, *salt_columns],
            compare_line_pairs,
            schema,
        )
        .where(col("n") > 0)
        .groupBy("line_a", "line_b")
        .agg(
            F.sum("n").alias("shared_cells"),
            (F.sum("dz") / F.sum("n")).alias("mean_dz"),
            sqrt(F.sum("dz2") / F.sum("n")).alias("rms_dz"),
        )
        .where(col("shared_cells") >= min_cells)
    )


def compute_strip_adjustment(
    heights: DataFrame, max_entries: int = linear.MAX_TASK_ENTRIES
) -> DataFrame:
    """Return each line's overlap_cells and the shift_m that minimises all squared differences plus the squared shifts.

    The pairwise squared differences of k heights sum to k times their squared deviations from the mean. Treating that
    mean as an extra unknown avoids enumerating pairs, and cells covered by the same lines can share the unknown.
    """
    # Unknown i is a line's shift. Unknown j is the mean shift of a set of lines, keyed by a 128-bit hash of that set.
    line_set_hash = concat_ws(
        ":", *(bit_xor(xxhash64(lit(seed), LINE_KEY)) for seed in (1, 2))
    )
    cell_stats = heights.groupBy(*CELL_KEYS).agg(
        count("*").alias("k"), avg("height").alias("mean"), line_set_hash.alias("j")
    )
    constraints = (
        heights.join(force_sort_merge_join(cell_stats), CELL_KEYS)
        .groupBy(col(LINE_KEY).cast("string").alias("i"), "j")
        .agg(
            count_if(col("k") > 1).alias("overlap_cells"),
            F.sum("k").cast("double").alias("weight"),
            F.sum(col("k") * (col("mean") - col("height"))).alias("load"),
        )
    )
    constraints = materialize(constraints)
    lines = constraints.groupBy("i").agg(F.sum("overlap_cells").alias("overlap_cells"))
    # Each constraint couples i and j in a weighted graph Laplacian; an L2 term regularises each shift towards zero.
    laplacian_entries = "stack(4, i, i, weight, j, j, weight, i, j, -weight, j, i, -weight) AS (i, j, entry)"
    matrix = (
        constraints.where(col("overlap_cells") > 0)
        .selectExpr(laplacian_entries)
        .union(lines.select("i", "i", lit(1.0)))
    )
    shifts = linear.solve(matrix, constraints, tolerance=1e-15, max_entries=max_entries)
    return lines.join(force_sort_merge_join(shifts), "i").select(
        col("i").cast("long").alias(LINE_KEY),
        "overlap_cells",
        col("solution").alias("shift_m"),
    )
