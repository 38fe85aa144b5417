"""A Bloom filter made of built-in functions, which spares a join the shuffle of rows that cannot match.

All bits of a key lie in one word of 64 (Putze, Sanders and Singler, 2007), so a probe is a single look-up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
PAGE_WORDS = 1024
# 64 MB in all. That lets one stranger in two hundred pass up to 33 million keys, and more of them beyond.
MAX_PAGES = 8192


def apply_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    column: str,
    key_count: int,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """All rows whose `column`, a 64-bit hash, is in that column of `keys`, and a few others. No row is shuffled.

    `key_count` only sizes the filter, which is broadcast and never has more than `max_pages` pages.
    """
    words = PAGE_WORDS * min(key_count // (KEYS_PER_WORD * PAGE_WORDS) + 1, max_pages)
    marks = keys.select(
        _word_index(col(column), words).alias("word"),
        _key_mask(col(column)).alias("bits"),
    )
    blank = keys.sparkSession.range(words).selectExpr("id AS word", "0L AS bits")
    pages = (
        marks.unionByName(blank)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / PAGE_WORDS).alias("page"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"))
    )
    word = _word_index(rows[column], words)
    mask = _key_mask(rows[column])
    marked = (
        get(pages["words"], (word % PAGE_WORDS).cast("int")).bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(pages),
        (floor(word / PAGE_WORDS) == pages["page"]) & marked,
        "left_semi",
    )


def _word_index(key: Column, words: int) -> Column:
    return shiftrightunsigned(key, 6 * BITS_PER_KEY) % words


def _key_mask(key: Column) -> Column:
    places = (
        shiftrightunsigned(key, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    return reduce(
        lambda mask, place: mask.bitwiseOR(_bit_mask(place)),
        places,
        lit(0).cast("long"),
    )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)
