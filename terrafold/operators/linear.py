"""Solver for sparse least-squares systems stored in DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from terrafold.kernels.solvers import MAX_ITERATIONS, conjugate_gradients
from terrafold.operators.ranks import with_running_totals
from terrafold.operators.skew import force_sort_merge_join
from terrafold.session import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from terrafold.tasks import Output, Record, Rows, map_cogroups, spread

MAX_TASK_ENTRIES = 2_000_000
_BLOCK_TOLERANCE = 1e-8
_STATE_COLUMNS = ["i", "diagonal", "solution", "residual", "direction", "response"]


def solve(
    matrix: DataFrame,
    rhs: DataFrame,
    tolerance: float,
    max_entries: int = MAX_TASK_ENTRIES,
) -> DataFrame:
    """Solve a symmetric positive definite system by conjugate gradients, returning the `solution` for each `i`.

    `matrix` has columns i, j and `entry`, and `rhs` has columns i and `load`; duplicate keys are summed. Iteration
    stops when no residual, divided by its diagonal entry, exceeds `tolerance`.

    Consecutive unknowns are partitioned into blocks of about `max_entries` entries, each solved within one task.
    Multiple blocks act as a block Jacobi preconditioner, so shuffles scale with inter-block coupling, not block size.
    """
    matrix, entry_count = materialize_and_count(
        matrix.groupBy("i", "j").agg(F.sum("entry").alias("entry"))
    )
    diagonal = expr("sum(entry) FILTER (WHERE i = j) AS diagonal")
    equations = matrix.groupBy("i").agg(diagonal, count("*").alias("entries"))
    initial_residuals = rhs.groupBy("i").agg(F.sum("load").alias("residual"))
    unknowns = equations.join(
        force_sort_merge_join(initial_residuals), "i", "left"
    ).fillna({"residual": 0.0})
    if entry_count > max_entries:
        running_totals = with_running_totals(
            unknowns, [col("i")], {"filled": col("entries")}
        )
        return _solve_in_blocks(
            matrix,
            running_totals.selectExpr("*", f"(filled - 1) div {max_entries} AS block"),
            tolerance,
        )

    def solve_single_block(_: Record, entries: Rows, rows: Rows) -> Output:
        yield {"i": rows["i"], "solution": _solve_block(entries, rows, tolerance)}

    cogroup_inputs = (df.withColumn("block", lit(0)) for df in (matrix, unknowns))
    return map_cogroups(
        *cogroup_inputs, ["block"], solve_single_block, "solution double", keep=["i"]
    )


def _solve_block(entries: Rows, unknowns: Rows, tolerance: float) -> np.ndarray:
    order = np.argsort(unknowns["i"])
    coefficients = entries["entry"]
    i, j = (
        order[np.searchsorted(unknowns["i"], entries[axis], sorter=order)]
        for axis in "ij"
    )
    diagonal = unknowns["diagonal"]
    rhs = unknowns["residual"]
    return conjugate_gradients(
        lambda vector: np.bincount(i, coefficients * vector[j]),
        lambda residual: residual / diagonal,
        rhs,
        0 * rhs,
        tolerance,
    )


def _solve_in_blocks(
    matrix: DataFrame, unknowns: DataFrame, tolerance: float
) -> DataFrame:
    """Solve with the matrix pre-partitioned both by column and by block, so that iterations only shuffle vectors.

    Both copies are cached on top of materialized rows, so Spark can recompute partitions if an executor is lost.
    """
    zeros = dict.fromkeys(["solution", "direction", "response"], lit(0.0))
    state = materialize(unknowns.withColumns(zeros).select("block", *_STATE_COLUMNS))
    block_diagonal = matrix.join(force_sort_merge_join(state.select("i", "block")), "i")
    block_diagonal = block_diagonal.join(
        force_sort_merge_join(state.selectExpr("i AS j", "block")),
        ["j", "block"],
        "left_semi",
    )
    by_block = spread(block_diagonal, ["block"]).cache()
    by_column = spread(matrix, ["j"]).sortWithinPartitions("j").cache()
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is populated.
        for cached in (by_block, by_column):
            cached.count()
        return _run_flexible_cg(by_block, by_column, state, tolerance)
    finally:
        for cached in (by_block, by_column):
            cached.unpersist()


def _run_flexible_cg(
    by_block: DataFrame, by_column: DataFrame, state: DataFrame, tolerance: float
) -> DataFrame:
    """Run the flexible conjugate gradient method, which tolerates an inexact preconditioner."""

    def precondition(_: Record, entries: Rows, rows: Rows) -> Output:
        block_solution = _solve_block(
            entries,
            rows,
            _BLOCK_TOLERANCE * np.abs(rows["residual"] / rows["diagonal"]).max(),
        )
        yield {name: rows[name] for name in _STATE_COLUMNS} | {"guess": block_solution}

    schema = ", ".join(f"{name} double" for name in (*_STATE_COLUMNS[1:], "guess"))
    direction, curvature = col("direction"), 1.0
    for _ in range(MAX_ITERATIONS):
        preconditioned = map_cogroups(
            by_block,
            state,
            ["block"],
            precondition,
            schema,
            ["block", "i"],
            left_is_spread=True,
        )
        state, metrics = materialize_and_measure(
            preconditioned,
            worst="max(abs(residual / diagonal))",
            overlap="sum(guess * response)",
        )
        if not metrics["worst"] > tolerance:
            return state.select("i", "solution")
        next_direction = col("guess") - metrics["overlap"] / curvature * direction
        state = state.withColumn("direction", next_direction).drop("response")
        product_terms = by_column.join(
            force_sort_merge_join(state.selectExpr("i AS j", "direction")), "j"
        )
        matvec = product_terms.groupBy("i").agg(
            F.sum(col("entry") * direction).alias("response")
        )
        state, metrics = materialize_and_measure(
            state.join(force_sort_merge_join(matvec), "i"),
            curvature="sum(direction * response)",
            pull="sum(direction * residual)",
        )
        curvature = metrics["curvature"]
        step_size = metrics["pull"] / metrics["curvature"]
        solution = col("solution") + step_size * direction
        residual = col("residual") - step_size * col("response")
        state = state.withColumns({"solution": solution, "residual": residual}).drop(
            "guess"
        )
    raise ArithmeticError("conjugate gradients did not converge")
