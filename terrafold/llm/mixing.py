"""Sample sources according to target weights, with an exact word budget per source.

Each document gets a pseudorandom hash key. Range partitioning and distributed prefix sums compute each document's
word offset within its source, in key order. Each source is repeated for as many full epochs as its budget allows,
then cut off at the exact word. Only keys and sizes are shuffled; the texts only need their source's cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from terrafold.llm.expressions import text_or_empty
from terrafold.operators.skew import join_skewed, force_sort_merge_join
from terrafold.session import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Adds a `weight` column to a DataFrame with one row per `origin` (a struct with a `source` field).
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. A None key matches the null source; unlisted sources get `default`."""
    weight = lit(float(default))
    for source, value in weights.items():
        weight = when(col("origin.source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = prefix_sums(
            sources.withColumn("sources", lit(1)), [], ["origin"], ["sources"]
        )
        index = (col("sources_before") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit([float(w) for w in weights]), index).alias("weight"),
        )

    return assign_weights


class Mix:
    """Compute how many words to sample from each document. Words are delimited by ASCII whitespace.

    The total budget, `budget_share` times the corpus word count, is allocated to sources by weight. Each target
    is capped at `max_epochs` times the source size, and the excess is redistributed to the other sources. Each
    source contributes its target, rounded to the nearest word.

    Null is treated as a regular source. Null or empty texts have zero words, and long texts are counted in full.
    Duplicate rows are all counted and sampled identically, so a cutoff on n duplicates may fall up to n - 1 words
    short. Empty input yields empty output. The result is deterministic for a given `seed` and input, regardless
    of row order or partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._rows = documents.select(
            "doc_id",
            struct(isnull("source").alias("unnamed"), "source").alias("origin"),
            xxhash64(lit(seed), "doc_id", "text").alias("key"),
            regexp_count(text_or_empty(), lit(r"\S+")).cast("long").alias("size"),
            struct("*").alias("row"),
        )
        self._sizes = materialize(self._rows.drop("row"))
        sources = materialize(
            self._sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        targets = _compute_source_targets(weights(sources), budget_share, max_epochs)
        self._cuts, self._source_count = materialize_and_count(
            _cuts(self._sizes, targets)
        )

    def quotas(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, source target, words taken across all epochs, and source."""
        return self._with_taken(self._sizes).select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return each row once per `epoch` it is sampled in, with the number of `words` taken in that epoch.

        The text at a source's cutoff is truncated after its last sampled word. Existing `epoch` and `words`
        columns are overwritten; all other columns are preserved.
        """
        quotas_df = self._with_taken(self._rows)
        epochs = when(col("taken") > 0, expr("sequence(0L, (taken - 1) div size)"))
        exploded_df = quotas_df.select(
            "row", "size", "taken", explode(epochs).alias("epoch")
        )
        words = least("size", col("taken") - col("epoch") * col("size"))
        text = when(
            words < col("size"), _first_words(col("row.text"), words)
        ).otherwise(col("row.text"))
        row = (
            col("row")
            .withField("text", text)
            .withField("epoch", col("epoch"))
            .withField("words", words)
        )
        return exploded_df.select(row.alias("row")).select("row.*")

    def _with_taken(self, df: DataFrame) -> DataFrame:
        last_epoch = """CASE WHEN (key, size) < (cut.key, cut.size) AND cut IS NOT NULL THEN size
                             WHEN (key, size) = (cut.key, cut.size) THEN cut.words ELSE 0 END"""
        with_cutoffs = join_skewed(
            df, self._cuts, ["origin"], by=["key"], table_rows=self._source_count
        )
        return with_cutoffs.withColumn("taken", expr(f"epochs * size + {last_epoch}"))


def prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before`, the exclusive running sum per group, for each of `sum_cols`. Group keys must be non-null.

    Groups are range-partitioned, so each window covers only one partition or one subtotal per partition.
    """
    # Range boundaries are sampled, so materialize the rows to keep the partitioning stable.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    keys = [*group_by, "range"]

    def sum_preceding(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    totals = partitioned.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sum_cols))
    offsets = totals.select(
        *keys,
        *(sum_preceding(c, group_by, ["range"]).alias(f"{c}_before") for c in sum_cols),
    )
    sums = {
        f"{c}_before": col(f"{c}_before") + sum_preceding(c, keys, order_by)
        for c in sum_cols
    }
    return (
        partitioned.join(force_sort_merge_join(offsets), keys)
        .withColumns(sums)
        .drop("range")
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: a shared level times the source's weight, capped at its ceiling.

    Sources saturate in order of ceiling / weight. Assuming that only the first k saturate gives a lower bound on
    the level, which is exact for the correct k. The level is therefore the maximum of these bounds.
    """
    sources, totals = materialize_and_measure(
        sources.withColumn("ceiling", col("source_size") * max_epochs),
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0D)",
        invalid="count_if(weight IS NULL OR isnan(weight) OR weight < 0)",
    )
    if totals["invalid"]:
        raise ValueError("every source needs a weight of zero or more")
    weighted = sources.where("weight > 0").withColumn(
        "full_at", col("ceiling") / col("weight")
    )
    remaining_words = budget_share * totals["words"] - col("ceiling_before")
    remaining_weight = greatest(totals["weight"] - col("weight_before"), "weight")
    cumulative_df = prefix_sums(
        weighted, [], ["full_at", "origin"], ["ceiling", "weight"]
    )
    level = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "origin", "source_size", least("ceiling", level * col("weight")).alias("target")
    )


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full `epochs` and the cutoff of its final partial epoch, `cut` (key, size, words)."""
    budget = "bigint(round(target))"
    size = "greatest(source_size, 1)"
    budgets = targets.selectExpr(
        "*", f"{budget} div {size} AS epochs", f"{budget} % {size} AS rest"
    )
    distinct = sizes.groupBy("origin", "key", "size").agg(
        count("*").alias("copies"), F.sum("size").alias("words")
    )
    with_offsets = prefix_sums(distinct, ["origin"], ["key", "size"], ["words"])
    cutoffs = (
        join_skewed(
            with_offsets, budgets.select("origin", "rest"), ["origin"], by=["key"]
        )
        .where("words_before <= rest AND rest < words_before + words")
        .selectExpr(
            "origin",
            "struct(key, size, (rest - words_before) div copies AS words) AS cut",
        )
    )
    return budgets.join(force_sort_merge_join(cutoffs), "origin", "left")


def _first_words(text: Column, word_count: Column) -> Column:
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, word_count.cast("int")), ""
    )
