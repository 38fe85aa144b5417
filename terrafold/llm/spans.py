"""Find, format and redact text spans using only Spark built-in functions.

A span is a struct of `start` and `end` (zero-based code point offsets, end exclusive), `kind` and `score`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from terrafold.llm.expressions import bind, prefix_scan

CONTEXT_CHARS = 40


def matches(text: Column, pattern: str) -> Column:
    """Return a pattern's leftmost, non-overlapping matches, each with start, end, value and left context (`before`).

    Spark does not return match offsets, so they are computed as a cumulative sum of the match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            value = get(values, i)
            left_context = right(get(gaps, i), lit(CONTEXT_CHARS))
            start = end - length(value)
            return struct(
                start.alias("start"),
                end.alias("end"),
                value.alias("value"),
                left_context.alias("before"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        match_structs = bind(
            split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)


def span(match: Column, kind: Column | str, score: Column | float = 1.0) -> Column:
    """Build a span struct from a match."""
    kind = lit(kind).alias("kind")
    score = lit(score).alias("score")
    return struct(match["start"].alias("start"), match["end"].alias("end"), kind, score)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in `kinds`, then by end."""
    keyed_spans = transform(
        spans,
        lambda s: struct(
            s["start"], array_position(lit(list(kinds)), s["kind"]), s.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the text's sorted spans with `[KIND]`. Overlapping spans share the first span's placeholder."""

    def replace_spans(
        sorted_spans: Column, characters: Column, running_max_ends: Column
    ) -> Column:
        def build_segment(s: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            gap = array_join(
                F.slice(characters, previous_end + 1, s["start"] - previous_end), ""
            )
            return when(
                s["start"] >= previous_end,
                concat(gap, lit("["), upper(s["kind"]), lit("]")),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            substr(text, array_max(running_max_ends) + 1),
        )

    def redact_if_nonempty(sorted_spans: Column) -> Column:
        inputs = struct(
            split(text, "").alias("characters"),
            prefix_scan(sorted_spans["end"], greatest).alias("reach"),
        )
        redacted = bind(
            inputs,
            lambda args: replace_spans(sorted_spans, args["characters"], args["reach"]),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return bind(spans, redact_if_nonempty)
