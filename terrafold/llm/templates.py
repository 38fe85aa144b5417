"""Convert texts to templates, e.g. "Mary Ann runs twenty-five km" becomes "<name> runs <number> <unit>".

A multi-word value is a single token, so a longer name or number does not shift the positions of later tokens.

Names are detected only by capitalisation, and "$5" differs from "5" only by its symbol. A near-duplicate may add or
drop either, so each text has two variants (`reading`): 0 ignores case and symbols, and 1 uses them to tag names and
units.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from terrafold.llm.expressions import text_or_empty

# Spelled-out numbers, common units of measurement, and pronouns that change when a name is substituted.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion"""
LENGTH_UNITS = """mm cm m km millimet(?:er|re)s? centimet(?:er|re)s? met(?:er|re)s? kilomet(?:er|re)s?
    inch(?:es)? foot feet ft yards? miles?"""
LENGTH_MODIFIERS = "square cubic nautical"
TIME_UNITS = "s seconds? min minutes? h hours? days? weeks? months? years?"
OTHER_UNITS = """mph mg g kg milligrams? grams? kilograms? tons? tonnes? ounces? oz pounds? lbs?
    ml l millilit(?:er|re)s? lit(?:er|re)s? gallons? cups? dollars? cents? euros? usd eur percent degrees?"""
PRONOUNS = "he she him her his hers himself herself"
CURRENCY_SIGNS = "$£¥€"
UNIT_SIGNS = f"%°{CURRENCY_SIGNS}"

# A token is a word, a number with its separators, a unit symbol, or a single CJK character.
# Tokens are tab-delimited, but up to four capitalised words form one token and keep their original separators.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]"
_WORD_JOINERS = r"\x20'\-"
_WORD_SEPARATOR = rf"[\t{_WORD_JOINERS}]"
_PROPER_NAME_PREFIX = (
    rf"(?:\p{{Lu}}{_LETTER}*+[{_WORD_JOINERS}](?=\p{{Lu}}\p{{Ll}})){{0,3}}+"
)
# The first alternative and the uncaptured suffix are only fast paths that avoid most slow Unicode category checks.
_TOKEN = rf"([a-z]++{_LETTER}*+|{_PROPER_NAME_PREFIX}{_LETTER}++|\d++(?:[.,:/]\d++)*+|[{_CJK_RANGE}{UNIT_SIGNS}])[ ,.]*+"


def extract_templates(texts: DataFrame, key: str) -> DataFrame:
    """Return two rows per text, with its `key`, `reading`, `tokens`, and a `template` with one entry per token.

    Each entry is either a placeholder such as `<number>` or the lowercased token. Null text is treated as empty.
    """
    line = col("line")
    is_plain = col("reading") == 0
    plain_line = regexp_replace(
        regexp_replace(line, rf"<unit=[{UNIT_SIGNS}]>\t", ""),
        f"[{_WORD_JOINERS}]",
        "\t",
    )
    names_masked = when(is_plain, line).otherwise(
        regexp_replace(line, r"\t\p{Lu}[^\t]++", "\t<name>")
    )
    template = lower(regexp_replace(names_masked, "=[^>]*+", ""))
    trimmed_arrays = (
        F.slice(name, 2, size(name) - 2).alias(name) for name in ("tokens", "template")
    )
    return (
        texts.select(key, _tokenize_and_tag_values(text_or_empty()).alias("line"))
        .withColumn("reading", explode(lit([0, 1])))
        .withColumn("line", when(is_plain, plain_line).otherwise(line))
        .select(
            key,
            "reading",
            split(line, "\t").alias("tokens"),
            split(template, "\t").alias("template"),
        )
        .select(key, "reading", *trimmed_arrays)
    )


def is_placeholder(entry: Column) -> Column:
    """Return whether a template entry is a placeholder."""
    return entry.startswith("<")


def _tokenize_and_tag_values(text: Column) -> Column:
    """Return tab-delimited tokens, with values tagged as in `<unit=km_h>` and currency symbols after their amounts."""
    tokens = regexp_extract_all(replace(text, lit("’"), lit("'")), lit(_TOKEN), 1)
    line = concat(lit("\t"), concat_ws("\t", tokens), lit("\t"))
    for kind, pattern in _value_patterns().items():
        line = regexp_replace(
            line,
            f" ((?i){pattern})(?= )".replace(" ", _WORD_SEPARATOR),
            f"\t<{kind}=$1>",
        )
    values_joined = regexp_replace(
        line, rf"((?:=|\G(?!^))[^>\t{_WORD_JOINERS}]*+){_WORD_SEPARATOR}", "$1_"
    )
    tags_delimited = regexp_replace(values_joined, f">[{_WORD_JOINERS}]", ">\t")
    return regexp_replace(
        tags_delimited, rf"(<unit=[{CURRENCY_SIGNS}]>)\t(<number=[^>]*+>)", "$2\t$1"
    )


def _value_patterns() -> dict[str, str]:
    """Return the regex for each value type. A space in a pattern stands for any word separator."""
    number_word = f"{_build_alternation_regex(NUMBER_WORDS)}(?= )"
    time_unit = _build_alternation_regex(TIME_UNITS)
    length_or_speed = f"(?:{_build_alternation_regex(LENGTH_MODIFIERS)} )?{_build_alternation_regex(LENGTH_UNITS)}(?: (?:per )?{time_unit})?"
    unit_lookahead = f"(?={_build_alternation_regex(LENGTH_MODIFIERS, LENGTH_UNITS, TIME_UNITS, OTHER_UNITS)} )"
    return {
        "number": rf"(?:\d\S*+|{number_word})(?: {number_word}){{0,8}}+",
        "unit": f"{unit_lookahead}(?:{length_or_speed}|{time_unit}|{_build_alternation_regex(OTHER_UNITS)})|[{UNIT_SIGNS}]",
        "pronoun": _build_alternation_regex(PRONOUNS),
    }


def _build_alternation_regex(*word_lists: str) -> str:
    """Build a regex that matches any of the words, grouped by first letter so that non-matches fail fast."""
    by_initial = groupby(sorted(" ".join(word_lists).split()), key=lambda word: word[0])
    branches = {
        initial: "|".join(word[1:] for word in words) for initial, words in by_initial
    }
    return f"(?:{'|'.join(f'{initial}(?:{suffixes})' for initial, suffixes in branches.items())})"
