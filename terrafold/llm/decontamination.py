"""Find benchmark items in a corpus, even where their numbers, names and units have been changed.

Texts become templates, in which "Tom runs 5 km" reads "<name> runs <number> <unit>". Every window of a few template
words is hashed and joined with the benchmark's windows. Windows that match at one offset form an alignment, which
counts only if it fills the slots consistently: where the item repeats a value, so does the document, and the
reverse. All work is done by built-in functions. Only windows that match are shuffled, and, for a benchmark too
large to broadcast, the few others that pass its Bloom filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from terrafold.llm import bloom, corpus
from terrafold.llm.templates import is_placeholder, extract_templates
from terrafold.operators.skew import (
    MAX_BROADCAST_ROWS,
    SkewedKeys,
    broadcast_if_small,
    join_skewed,
    force_sort_merge_join,
)
from terrafold.session import materialize, materialize_and_count

# The columns that describe one of an item's two templates.
_TEMPLATE_KEYS = ["item", "reading", "length"]


@dataclass(frozen=True)
class MatchRules:
    """When a document leaks an item.

    Windows are `window` tokens long, and those of the benchmark need `min_fixed` tokens that are no slots. So an
    item of fewer tokens, or of hardly anything but slots, is too unspecific to be found. An alignment needs
    `min_consistency`, which is 1 if the item's values and the document's correspond one to one. The alignments
    must cover `min_tokens` of the item's tokens, or else the share `min_coverage` of them.

    The limits whose names start with `max` shape the joins and never the result. They bound the benchmark windows
    that are broadcast, the occurrences of one window that a task joins, and the items that a window may have
    before it counts as a stock phrase.
    """

    window: int = 6
    min_fixed: int = 2
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_coverage: float = 0.8
    max_broadcast_windows: int = MAX_BROADCAST_ROWS
    max_task_windows: int = 1_000_000
    max_window_items: int = 32


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """A row for each document and item that it leaks: doc_id, item_id, the item's `coverage`, `changed_slots`.

    `benchmark` has item_id and text. Case, punctuation and spacing do not matter. Null and empty texts match
    nothing, long ones are searched whole, and repeated rows on either side count once.
    """
    return _match_documents(documents, benchmark, rules).select(
        "document.doc_id", "item.item_id", "coverage", "changed_slots"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """For each row: doc_id, `contaminated`, the `n_items` that `find_leaks` finds, and their best `coverage`.

    `reparameterised` says that some item has other values than in the benchmark. Repeated rows and those without
    a doc_id are all returned. An empty benchmark contaminates nothing, and no documents give no rows.
    """
    summary = (
        _match_documents(documents, benchmark, rules)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            (F.max("changed_slots") > 0).alias("reparameterised"),
        )
    )
    flagged = documents.select(corpus.document_key()).join(
        broadcast_if_small(summary), "document", "left"
    )
    filled = flagged.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    return filled.selectExpr(
        "document.doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "coverage",
        "reparameterised",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """The rows, with all their columns, in which `find_leaks` finds nothing."""
    return corpus.exclude_documents(
        documents, _match_documents(documents, benchmark, rules)
    )


def _match_documents(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    items = benchmark.select(
        struct("item_id", xxhash64("text").alias("variant")).alias("item"), "text"
    ).distinct()
    wanted = (
        _extract_windows(items, "item", rules.window)
        .where(
            size(F.filter("template", lambda token: ~is_placeholder(token)))
            >= rules.min_fixed
        )
        .withColumnsRenamed({"position": "item_position", "tokens": "item_tokens"})
    )
    offered = _extract_windows(
        documents.select(corpus.document_key(), "text"), "document", rules.window
    )
    hits = _hits(offered.drop("reading", "length", "template"), wanted, rules)

    consistent = _align_matches(hits).where(
        _slot_consistency(col("pairs")) >= rules.min_consistency
    )
    changed = when(col("expected") != col("found"), col("place"))
    covered = (
        consistent.select("document", *_TEMPLATE_KEYS, inline("pairs"))
        .groupBy("document", *_TEMPLATE_KEYS)
        .agg(
            size(collect_set("place")).alias("covered"),
            size(collect_set(changed)).alias("changed_slots"),
        )
        .withColumn("coverage", col("covered") / col("length"))
    )
    closest = min_by(
        struct("coverage", "changed_slots"), struct(-col("coverage"), "changed_slots")
    )
    leaks = (
        covered.where(_meets_leak_threshold(rules))
        .groupBy("document", "item")
        .agg(closest.alias("closest"))
    )
    return leaks.select("document", "item", "closest.*")


def _meets_leak_threshold(rules: MatchRules) -> Column:
    return (col("covered") >= rules.min_tokens) | (
        col("covered") / col("length") >= rules.min_coverage
    )


def _hits(offered: DataFrame, wanted: DataFrame, rules: MatchRules) -> DataFrame:
    """Each window of a document beside each equal one of an item, for every item that the document may leak.

    A stock phrase such as "which of the following statements is true" would pair all documents that have it with
    all items that do. So it is looked up only for the pairs that share some other window as well.
    """
    wanted, count = materialize_and_count(wanted)
    stock, stock_count = materialize_and_count(_find_common_windows(wanted, rules))
    if count > rules.max_broadcast_windows:
        offered = materialize(
            bloom.apply_bloom_filter(offered, wanted, "window", count)
        )
    elif stock_count:
        offered = materialize(
            offered.join(
                broadcast(wanted.select("window").distinct()), "window", "left_semi"
            )
        )
    if not stock_count:
        return _join_windows(offered, wanted, count, rules)

    set_aside = broadcast_if_small(stock, stock_count, rules.max_broadcast_windows)
    telling = wanted.join(set_aside, ["window", "item"], "left_anti")
    hits = materialize(_join_windows(offered, telling, count - stock_count, rules))
    suspects = hits.select("document", "item").distinct()
    awaited = join_skewed(
        suspects, stock, ["item"], by=["document"], table_rows=stock_count
    )
    return hits.unionByName(
        offered.join(force_sort_merge_join(awaited), ["document", "window"])
    )


def _find_common_windows(wanted: DataFrame, rules: MatchRules) -> DataFrame:
    """The windows that many items share, for those items of which such windows alone cannot make a leak."""
    frequent = (
        wanted.groupBy("window").count().where(col("count") > rules.max_window_items)
    )
    shared = wanted.join(force_sort_merge_join(frequent), "window", "left_semi")
    places = explode(
        sequence("item_position", col("item_position") + rules.window - 1)
    ).alias("place")
    reach = shared.select(*_TEMPLATE_KEYS, places).groupBy(*_TEMPLATE_KEYS)
    harmless = reach.agg(count_distinct("place").alias("covered")).where(
        ~_meets_leak_threshold(rules)
    )
    return shared.join(force_sort_merge_join(harmless), _TEMPLATE_KEYS, "left_semi")


def _join_windows(
    offered: DataFrame, wanted: DataFrame, count: int, rules: MatchRules
) -> DataFrame:
    """Join with the `count` windows that are wanted: by broadcast, or salted if they are too many for that."""
    if count <= rules.max_broadcast_windows:
        return offered.join(broadcast(wanted), "window")
    crowded = SkewedKeys(offered, ["window"], rules.max_task_windows)
    return crowded.join(offered, wanted, by=["document", "position"]).drop("share")


def _extract_windows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Every window of both readings of each text: its position, hash, template and tokens."""
    length = size("template")
    position = col("position")
    positions = when(length >= width, sequence(lit(0), length - width))
    return (
        extract_templates(texts, key)
        .withColumn("position", explode(positions))
        .select(
            key,
            "reading",
            "position",
            length.alias("length"),
            xxhash64(
                "reading", *(get("template", position + i) for i in range(width))
            ).alias("window"),
            F.slice("template", position + 1, width).alias("template"),
            F.slice("tokens", position + 1, width).alias("tokens"),
        )
    )


def _align_matches(hits: DataFrame) -> DataFrame:
    """For each document, item, reading and offset, the `pairs` of tokens that meet: at most one per item token."""

    def pair(token: Column, i: Column) -> Column:
        return struct(
            (col("item_position") + i).alias("place"),
            is_placeholder(token).alias("slot"),
            lower(get("item_tokens", i)).alias("expected"),
            lower(get("tokens", i)).alias("found"),
        )

    keys = ("document", *_TEMPLATE_KEYS)
    offset = (col("position") - col("item_position")).alias("offset")
    pairs = hits.select(
        *keys, offset, explode(transform("template", pair)).alias("pair")
    )
    # Comparing the fixed words themselves undoes any collision of hashes.
    verified = pairs.where("pair.slot OR pair.expected = pair.found")
    return verified.groupBy(*keys, "offset").agg(collect_set("pair").alias("pairs"))


def _slot_consistency(pairs: Column) -> Column:
    """The distinct slot values of the poorer side, over the distinct substitutions; 1 if there are no slots."""
    slots = F.filter(pairs, lambda pair: pair["slot"])
    substitutions = transform(
        slots, lambda pair: concat_ws(" ", pair["expected"], pair["found"])
    )
    expected, found, made = (
        size(array_distinct(x))
        for x in (slots["expected"], slots["found"], substitutions)
    )
    return coalesce(try_divide(least(expected, found), made), lit(1.0))
