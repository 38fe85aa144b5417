"""Exact quantiles and running totals, without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    spark_partition_id,
    when,
)

from terrafold.operators.skew import broadcast_if_small
from terrafold.session import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    task_count,
)

MAX_SORTED_ROWS = 500_000
_BINS = 4096


def compute_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    steps: Sequence[int],
    parts: int,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return the value at 1-based weighted rank ceil(k * total / parts) for each group and each k in `steps`.

    `values` must have non-null `keys`, a finite `value` and a positive integer `weight`. It is scanned several
    times, so it should be materialized or cheap to compute. The result has `keys`, `step`, `value`, `at_or_below`
    (the cumulative weight up to and including that value) and `total`.

    Groups of at most `max_sorted_rows` rows are sorted. Larger groups use a histogram search instead,
    which avoids shuffling their rows.
    """
    keys = list(keys)
    values = values.select(*keys, "value", "weight")
    step = expr(f"explode(array({', '.join(map(str, steps))}))")
    large_groups, num_large_groups = materialize_and_count(
        _summarize_bins(values, keys).where(f"size > {max_sorted_rows}")
    )
    if not num_large_groups:
        return _select_quantiles_by_sort(values, keys, step, parts)
    large_keys = broadcast_if_small(large_groups.select(*keys), num_large_groups)
    intervals = large_groups.withColumn("step", step).selectExpr(
        "*", "0L AS below", "weight AS total"
    )
    large_quantiles = _search_quantiles(
        values.join(large_keys, keys, "left_semi"),
        intervals,
        keys,
        parts,
        max_sorted_rows,
    )
    return _select_quantiles_by_sort(
        values.join(large_keys, keys, "left_anti"), keys, step, parts
    ).unionByName(large_quantiles)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total for each amount. Only identical rows may tie in `order_by`.

    The DataFrame is range-partitioned by `order_by`, and each partition is offset by the totals of those before it.
    The only unpartitioned window runs over one row per partition.
    """
    num_partitions = task_count(df.sparkSession)
    partitioned = materialize(df).repartitionByRange(num_partitions, *order_by)
    with_partition_id = materialize(
        partitioned.withColumn("range", spark_partition_id())
    )
    sums = with_partition_id.groupBy("range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = sums.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("range")) - col(name)
            for name in amounts
        }
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(amount).over(window) for name, amount in amounts.items()
    }
    return (
        with_partition_id.join(broadcast_if_small(offsets, num_partitions), "range")
        .withColumns(totals)
        .drop("range")
    )


def _contains_quantile_sql(parts: int) -> str:
    """Return a SQL predicate testing whether the rank for `step` is in the interval (below, below + weight]."""
    return (
        f"below * {parts} < step * total AND step * total <= (below + weight) * {parts}"
    )


def _select_quantiles_by_sort(
    values: DataFrame, keys: list[str], step: Column, parts: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("value")
    weight_sum = F.sum("weight")
    ranks = {
        "below": weight_sum.over(window.rowsBetween(Window.unboundedPreceding, 0))
        - col("weight"),
        "at_or_below": weight_sum.over(window),
        "total": weight_sum.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    quantiles = (
        values.withColumns(ranks)
        .withColumn("step", step)
        .where(_contains_quantile_sql(parts))
    )
    return quantiles.select(*keys, "step", "value", "at_or_below", "total")


def _summarize_bins(values: DataFrame, keys: list[str]) -> DataFrame:
    aggregates = (
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS size",
        "sum(weight) AS weight",
    )
    return values.groupBy(*keys).agg(*map(expr, aggregates))


def _search_quantiles(
    values: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    parts: int,
    max_sorted_rows: int,
) -> DataFrame:
    """Narrow each quantile's interval until it converges to a single value, scanning `values` once per iteration."""
    while True:
        intervals, metrics = materialize_and_measure(
            intervals, steps="count(*)", unsettled="count_if(low < high)"
        )
        if not metrics["unsettled"]:
            return intervals.selectExpr(
                *keys, "step", "low AS value", "below + weight AS at_or_below", "total"
            )
        # Quantiles in the same interval reuse one histogram.
        by_interval = intervals.groupBy(*keys, "low", "high", "size", "below", "total")
        search_intervals = broadcast_if_small(
            by_interval.agg(collect_list("step").alias("steps")), metrics["steps"]
        )
        intervals = _narrow_intervals(
            values.join(search_intervals, keys), keys, parts, max_sorted_rows
        )


def _narrow_intervals(
    candidates: DataFrame, keys: list[str], parts: int, max_sorted_rows: int
) -> DataFrame:
    """Split each interval into bins (one per value if it has few rows) and keep the bin containing each quantile."""
    value = col("value")
    low = col("low")
    high = col("high")
    needs_binning = (col("size") > max_sorted_rows) & (low < high)
    # Scale by the larger absolute bound so that subtracting two huge values cannot overflow.
    scale = greatest(F.abs(low), F.abs(high))
    fraction = (value / scale - low / scale) / (high / scale - low / scale)
    binned = candidates.where(value.between(low, high)).withColumn(
        "bin",
        when(needs_binning, floor(fraction * _BINS).cast("double")).otherwise(value),
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "below").orderBy("bin")
    )
    return (
        _summarize_bins(binned, [*keys, "below", "total", "steps", "bin"])
        .withColumn("below", col("below") + cumulative_weight - col("weight"))
        .withColumn("step", explode("steps"))
        .where(_contains_quantile_sql(parts))
        .drop("steps", "bin")
    )
