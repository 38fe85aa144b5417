"""Join helpers that guard against oversized broadcasts and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from terrafold.session import materialize_and_count, task_count

MAX_BROADCAST_ROWS = 500_000
MAX_CROWDED_KEYS = 100_000
SHARE_ROWS = 1_000_000


def broadcast_if_small(
    df: DataFrame, rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a DataFrame for a broadcast join, or for a sort-merge join if it has more than `max_rows` rows.

    If the row count `rows` is not given, the DataFrame is materialized and counted first.
    """
    if rows is None:
        df, rows = materialize_and_count(df)
    return broadcast(df) if rows <= max_rows else force_sort_merge_join(df)


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, which can spill to disk and lets adaptive query execution split skewed partitions.

    Spark estimates sizes from compressed files and does not account for growth from arrays or explodes, so it
    would mistake a tile table for a small one.
    """
    return df.hint("merge")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` on all columns of `keys`. A small key set is broadcast to avoid shuffling `rows`."""
    return rows.join(broadcast_if_small(keys.distinct()), keys.columns, "left_semi")


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be arbitrarily skewed, with a `table` that has few rows per key.

    The table is broadcast if its row count is small enough. Otherwise, skewed keys are salted with a hash of the
    `by` columns. The salt bucket size grows with the row count so that at most `MAX_CROWDED_KEYS` keys are salted,
    which bounds the broadcast that identifies them. `how` is inner, left, left_semi or left_anti.

    If `table_rows`, an upper bound on the table's row count, is not given, the table is materialized and counted first.
    """
    if table_rows is None:
        table, table_rows = materialize_and_count(table)
    if table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    skewed_keys = SkewedKeys(
        rows, keys, max(SHARE_ROWS, rows.count() // MAX_CROWDED_KEYS)
    )
    return skewed_keys.join(rows, table, by, how).drop("share")


class SkewedKeys:
    """The keys of a DataFrame that have more than `threshold` rows, found with one partially aggregated count.

    If a row represents several rows, the SQL expression `weight` gives how many.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], threshold: int, weight: str = "1"
    ):
        self._keys = list(keys)
        skewed_keys = (
            rows.groupBy(*keys)
            .agg(expr(f"sum({weight}) AS count"))
            .where(f"count > {threshold}")
        )
        salt_counts, self._count = materialize_and_count(
            skewed_keys.selectExpr(*keys, f"ceil(count / {threshold}) AS shares")
        )
        self._shares = broadcast_if_small(salt_counts, self._count)

    def __bool__(self) -> bool:
        return self._count > 0

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with non-skewed keys and the rows with skewed keys."""
        if not self:
            return rows, rows.where("false")
        return rows.join(self._shares, self._keys, "left_anti"), rows.join(
            self._shares, self._keys, "left_semi"
        )

    def deal(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add the salt column `share`, hashing `by` to split each key into buckets of about `threshold` rows."""
        return self._with_share(rows, f"pmod(xxhash64({', '.join(by)}), shares)")

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key, so that it matches all rows salted by `deal`."""
        return self._with_share(table, "explode(sequence(0L, shares - 1))")

    def join(
        self, rows: DataFrame, table: DataFrame, by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a salted join on the keys and `share`. `how` is inner or any of the left joins.

        Suited to joins whose work is far larger than their input, where skew does not show in the input's byte size.
        """
        keys = [*self._keys, "share"]
        salted = self.deal(rows, by)
        if how in ("left", "left_anti"):
            # These joins keep rows with a null key, which never match and so can go to any partition.
            has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in self._keys))
            salted = salted.withColumn(
                "share", when(has_null_key, xxhash64(*by)).otherwise(col("share"))
            )
        salted = salted.repartition(task_count(rows.sparkSession), *keys)
        return salted.join(force_sort_merge_join(self.replicate(table)), keys, how)

    def _with_share(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        if not self:
            # Always 0. Spark would constant-fold a literal into the partitioning, causing an extra shuffle.
            return rows.withColumn("share", expr(f"xxhash64({self._keys[0]}) % 1"))
        with_salt_counts = rows.join(self._shares, self._keys, "left").fillna(
            {"shares": 1}
        )
        return with_salt_counts.withColumn("share", expr(salt_sql)).drop("shares")
