"""Greedy observer siting: repeatedly select the observer that adds the most visible cells.

The algorithm looks sequential, but an observer that outranks all others whose viewsheds overlap its own will be
selected with exactly its current marginal gain, regardless of other selections. Gains never increase, so sorting
the selections by gain recovers the sequential order.

Observers are therefore partitioned into spatial blocks, and each block runs the greedy selection independently.
It defers only observers whose outcome may depend on another block. The next pass reconsiders them using
different block boundaries.
"""

from __future__ import annotations

import heapq
import itertools
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, bit_or, col, desc, expr, lit, nth_value, when

from terrafold.functions import grid
from terrafold.operators.graphs import MAX_TASK_ROWS, assign_blocks
from terrafold.operators.ranks import with_running_totals
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.squares import SQUARE_KEYS
from terrafold.session import materialize, materialize_and_measure
from terrafold.tasks import Output, Record, Rows, map_groups

_SQUARE_BYTES = 100


def select_observers(
    viewsheds: DataFrame, min_gain: int, max_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Greedily select observers from rows of viewer_id, square keys and a `visible` mask.

    Returns pick_no, viewer_id, new_cells and covered_cells. Ties go to the lowest viewer_id, and selection stops
    when no observer adds at least `min_gain` cells. A task holds at most `max_rows` squares plus those of one
    more observer.
    """
    min_gain = max(min_gain, 1)
    square_id = grid.cell_id(*map(col, SQUARE_KEYS)).alias("square")
    # `bits` marks the cells visible to an observer that no selected observer covers yet.
    viewsheds = (
        viewsheds.where("visible != 0")
        .groupBy("viewer_id", square_id)
        .agg(bit_or("visible").alias("bits"))
    )
    observer_aggs = (
        "sum(bit_count(bits)) AS gain",
        "min(square) AS place",
        "count(*) AS squares",
    )
    selections = []
    for iteration in itertools.count():
        viewsheds = materialize(viewsheds)
        candidates = (
            viewsheds.groupBy("viewer_id")
            .agg(*map(expr, observer_aggs))
            .where(col("gain") >= min_gain)
        )
        candidates, stats = materialize_and_measure(
            candidates, rows="coalesce(sum(squares), 0)"
        )
        blocks = assign_blocks(
            candidates, "place", stats["rows"], max_rows, iteration, size="squares"
        )
        viewsheds = viewsheds.join(
            force_sort_merge_join(blocks.drop("place", "squares")), "viewer_id"
        )
        select_in_block = partial(_select_lazy_greedy, min_gain)
        size_bytes = stats["rows"] * _SQUARE_BYTES
        selected = map_groups(
            _with_best_competitor(viewsheds),
            ["block"],
            select_in_block,
            "viewer_id long, new_cells long",
            size=size_bytes,
        )
        selections.append(materialize(selected))
        if stats["rows"] <= max_rows:
            break
        viewsheds = _remove_covered_cells(viewsheds, selections[-1])
    totals = {"pick_no": lit(1), "covered_cells": col("new_cells")}
    ordered = with_running_totals(
        reduce(DataFrame.unionByName, selections),
        [desc("new_cells"), asc("viewer_id")],
        totals,
    )
    return ordered.select("pick_no", "viewer_id", "new_cells", "covered_cells")


def _with_best_competitor(viewsheds: DataFrame) -> DataFrame:
    """Add `rival_gain` and `rival_id` of the best observer in any other block that sees each square, or 0 if none."""
    best_per_block = viewsheds.groupBy("square", "block").agg(
        expr("min(struct(-gain AS loss, viewer_id)) AS best")
    )
    rank_window = (
        Window.partitionBy("square")
        .orderBy("best")
        .rowsBetween(Window.unboundedPreceding, 1)
    )
    first, second = (nth_value("best", rank).over(rank_window) for rank in (1, 2))
    competitors = best_per_block.select(
        "square",
        "block",
        when(col("best") == first, second).otherwise(first).alias("rival"),
    )
    joined = viewsheds.join(
        force_sort_merge_join(competitors.dropna()), ["square", "block"], "left"
    )
    return joined.selectExpr(
        *viewsheds.columns,
        "nvl(-rival.loss, 0) AS rival_gain",
        "nvl(rival.viewer_id, 0) AS rival_id",
    )


def _remove_covered_cells(viewsheds: DataFrame, selected: DataFrame) -> DataFrame:
    """Remove the cells visible to the selected observers from all viewsheds."""
    covered = (
        viewsheds.join(force_sort_merge_join(selected), "viewer_id")
        .groupBy("square")
        .agg(bit_or("bits").alias("covered"))
    )
    joined = viewsheds.join(force_sort_merge_join(covered), "square", "left")
    return joined.selectExpr(
        "viewer_id", "square", "bits & ~coalesce(covered, 0) AS bits"
    ).where("bits != 0")


def _select_lazy_greedy(min_gain: int, _: Record, rows: Rows) -> Output:
    """Run lazy greedy selection, recomputing an observer's gain only when it reaches the top of the heap.

    An observer that does not outrank its best competitor is deferred. Its cells are reserved, which also defers
    any later observer that sees them.
    """
    order = np.lexsort((rows["rival_id"], -rows["rival_gain"], rows["viewer_id"]))
    viewer_ids, starts = np.unique(rows["viewer_id"][order], return_index=True)
    square_ids, square_index = np.unique(rows["square"][order], return_inverse=True)
    squares = np.split(square_index, starts[1:])
    bits = np.split(rows["bits"][order].view(np.uint64), starts[1:])
    competitors = list(
        zip(-rows["rival_gain"][order][starts], rows["rival_id"][order][starts])
    )
    covered, reserved = np.zeros((2, len(square_ids)), np.uint64)
    heap = sorted(zip((-rows["gain"][order][starts]).tolist(), range(len(starts))))
    selected = {}
    while heap:
        neg_cached_gain, observer = heapq.heappop(heap)
        uncovered = bits[observer] & ~covered[squares[observer]]
        gain = int(np.bitwise_count(uncovered).sum())
        if gain < min_gain:
            continue
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, observer))
        elif (-gain, viewer_ids[observer]) > competitors[observer] or (
            uncovered & reserved[squares[observer]]
        ).any():
            reserved[squares[observer]] |= uncovered
        else:
            selected[observer] = gain
            covered[squares[observer]] |= uncovered
    yield {
        "viewer_id": viewer_ids[list(selected)],
        "new_cells": list(selected.values()),
    }
