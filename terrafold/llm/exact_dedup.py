"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer ID (its "name"). Adjacent
IDs are paired and the pairs are assigned IDs in the same way, level by level, until each text has a single ID. IDs
come from comparing the values themselves, so hash collisions can never give two different texts the same ID.

The texts are read twice and shuffled once. Each subsequent level shuffles half as many integers as the previous one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    rank,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from terrafold.llm import corpus
from terrafold.llm.expressions import bind, text_or_empty
from terrafold.session import materialize, materialize_and_measure

BLOCK_BYTES = 1024
SORT_RUNS = 1 << 16
MIN_SHARE_ROWS = 128


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES, sort_runs: int = SORT_RUNS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and identity (the content ID) for each row.

    Whitespace is collapsed to single spaces before texts are compared and hashed; null is treated as empty. Each
    duplicate group keeps the row with the smallest doc_id, nulls last. Repeated rows are all counted and returned,
    but at most one is kept. A text of any length is distributed across many tasks. Empty input produces empty
    output. Blocks are sorted in `sort_runs` independent runs.
    """
    groups = _group_duplicates(documents, block_bytes, sort_runs)
    return corpus.explode_copies(groups).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "identity"
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return corpus.keep_canonical_documents(
        documents, _group_duplicates(documents, block_bytes, SORT_RUNS)
    )


def _group_duplicates(
    documents: DataFrame, block_bytes: int, sort_runs: int
) -> DataFrame:
    # Single spaces are already normalised, and skipping them saves one replacement per word.
    content = regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ").cast("binary")
    texts = documents.select(corpus.document_key(), content.alias("content"))
    blocks = _split_into_blocks(col("content"), block_bytes)

    block_hashes = transform(blocks, lambda block: xxhash64(block))
    digests, metrics = materialize_and_measure(
        texts.select(
            "document",
            sha2("content", 256).alias("text_sha256"),
            block_hashes.alias("probes"),
        ),
        blocks="coalesce(sum(size(probes)), 0)",
    )
    block_count = _block_count(col("content"), block_bytes).alias("width")
    blocks_df = texts.select("document", "content", block_count).select(
        "document", "width", posexplode(blocks).alias("position", "value")
    )
    content_ids = _compute_content_ids(
        blocks_df,
        digests.select(explode("probes").alias("probe")),
        metrics["blocks"],
        sort_runs,
    )
    copy_counts = digests.groupBy("document", "text_sha256").agg(
        F.count("*").alias("copies")
    )
    return corpus.assign_canonical_documents(
        materialize(copy_counts.join(content_ids, "document")), "identity"
    )


def _block_count(content: Column, block_bytes: int) -> Column:
    return greatest(ceil(length(content) / block_bytes), lit(1)).cast("int")


def _split_into_blocks(content: Column, block_bytes: int) -> Column:
    def slice_blocks(data: Column) -> Column:
        indices = sequence(lit(0), _block_count(data, block_bytes) - 1)
        return transform(
            indices, lambda index: substring(data, index * block_bytes + 1, block_bytes)
        )

    return bind(content, slice_blocks)


def _compute_content_ids(
    values_df: DataFrame, hashes_df: DataFrame, rows: int, sort_runs: int
) -> DataFrame:
    """Return each document's content ID, which encodes its final ID and the level that produced it."""
    ids_by_level = []
    for level in count():
        names, rows = _assign_value_ids(values_df, hashes_df, rows, sort_runs)
        ids_by_level.append(
            names.where("width = 1").selectExpr(
                "document", f"name * 32 + {level} AS identity"
            )
        )
        if not rows:
            return reduce(DataFrame.unionByName, ids_by_level).distinct()
        values_df = _pair_adjacent_ids(names.where("width > 1"))
        hashes_df = values_df.select(xxhash64("value").alias("probe"))


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair each document's IDs at positions 0 and 1, 2 and 3, and so on. A leftover ID is paired with null."""
    indexed_df = names.selectExpr(
        "document",
        "(width + 1) div 2 AS width",
        "position div 2 AS position",
        "position % 2 AS side",
        "name",
    )
    left, right = (F.max(when(col("side") == side, col("name"))) for side in (0, 1))
    return indexed_df.groupBy("document", "width", "position").agg(
        struct(left, right).alias("value")
    )


def _assign_value_ids(
    values_df: DataFrame, hashes_df: DataFrame, rows: int, sort_runs: int
) -> tuple[DataFrame, int]:
    """Replace each `value` with an ID (`name`) built from its sort run and rank, and count the next level's pairs.

    A value's hash (`probe`) only selects its run. To avoid skew, hot values are salted across several runs and
    then take the smallest ID assigned in any of them. There are at most `rows` hashes, so at most `sort_runs`
    of them are salted, into at most twice as many salt buckets. This bounds the size of both broadcasts.
    """
    rows_per_salt = max(MIN_SHARE_ROWS, rows // sort_runs + 1)
    hot_keys = (
        hashes_df.groupBy("probe")
        .agg(ceil(F.count("*") / rows_per_salt).alias("shares"))
        .where("shares > 1")
    )
    salt = coalesce(pmod(xxhash64("document", "position"), "shares"), lit(0))
    salted_df = (
        values_df.withColumn("probe", xxhash64("value"))
        .join(broadcast(hot_keys), "probe", "left")
        .withColumn("run", pmod(xxhash64("probe", salt), lit(sort_runs)))
    )
    run_window = Window.partitionBy("run").orderBy("value")
    value_id = dense_rank().over(run_window).cast("long") * sort_runs + col("run")
    is_first_salted_row = isnotnull("shares") & (
        row_number().over(run_window) == rank().over(run_window)
    )
    representative = when(is_first_salted_row, col("value"))
    ids_df, metrics = materialize_and_measure(
        salted_df.select(
            "document",
            "width",
            "position",
            value_id.alias("name"),
            representative.alias("witness"),
        ),
        pairs="count_if(width > 1 AND position % 2 = 0)",
        shares="count(witness)",
    )
    if metrics["shares"]:
        min_id = F.min("name").over(Window.partitionBy("witness")).alias("least")
        id_mapping = ids_df.where("witness IS NOT NULL").select("name", min_id)
        ids_df = ids_df.join(broadcast(id_mapping), "name", "left").withColumn(
            "name", coalesce("least", "name")
        )
    return ids_df.select("document", "width", "position", "name"), metrics["pairs"]
