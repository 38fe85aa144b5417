"""Group near-duplicates by SimHash fingerprint (Charikar, 2002), using a meet-in-the-middle search over Hamming balls.

Two fingerprints within a given Hamming distance share a variant that is within half that distance of both. Each
distinct fingerprint therefore emits all such variants, and fingerprints that share one are verified and linked.

At distance 4 a ball has 2,081 variants, so one row per variant would be more data than the texts. Instead, the shuffle
key is the variants' bit prefix: a `stem` represents all variants of one fingerprint with the same prefix, and is
expanded after the shuffle. Prefixes with more variants than the per-task limit are first extended by more bits.
This bounds task size for any size of corpus or near-duplicate cluster, without losing any links.
"""

from __future__ import annotations

import math
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from terrafold.kernels.graphs import component_labels
from terrafold.llm import batches, corpus
from terrafold.llm.components import find_connected_components
from terrafold.llm.expressions import text_or_empty
from terrafold.operators.skew import join_skewed
from terrafold.session import materialize, materialize_and_count, task_count
from terrafold.tasks import Output, Record, Rows, map_groups

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
PREFIX_BITS = 10
MAX_TASK_VARIANTS = 2_000_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint (in hex), component_id, group_size and kept flag.

    Fingerprints within Hamming distance `max_distance` are linked. Each connected component is identified by its
    smallest doc_id (nulls last), and that row is kept. Text that is null or has no words gets fingerprint zero and
    is linked like any other. Long texts are not truncated. Duplicate rows are all returned, but at most one is
    marked as kept. Empty input gives empty output.
    """
    groups_df = corpus.explode_copies(
        _group_duplicates(documents, shingle_words, max_distance)
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups_df.select(
        "doc_id",
        fingerprint_hex,
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, returning all columns of the rows that `find_near_duplicates` marks as kept."""
    return corpus.keep_canonical_documents(
        documents, _group_duplicates(documents, shingle_words, max_distance)
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words` is a single shingle.
    """
    hashes = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
        )
    shingle_counts = np.array(
        [len(text_hashes) for text_hashes in hashes], dtype=np.int64
    )
    # A histogram of byte values takes an eighth of the work of counting each bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    hash_bytes = (
        np.concatenate([np.empty(0, "<u8"), *hashes]).view(np.uint8).reshape(-1, 8).T
    )
    histograms = np.stack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            for byte in hash_bytes
        ],
        1,
    )
    majority = 2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None, None]
    return pa.array(np.packbits(majority.ravel(), bitorder="little").view("<i8"))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_task_variants: int = MAX_TASK_VARIANTS,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values, with the same connectivity as all near-duplicate pairs."""
    radius = (max_distance + 1) // 2
    flip_budget = radius - bit_count(col("fingerprint").bitwiseXOR(col("stem")))
    stems_df = fingerprints_df.select("fingerprint", col("fingerprint").alias("stem"))
    edge_dfs = []
    for remaining_bits in range(64, 0, -PREFIX_BITS):
        suffix_bits = max(remaining_bits - PREFIX_BITS, 0)
        stems_df = _expand_prefixes(
            stems_df,
            flip_budget,
            [
                _bit_flip_masks(remaining_bits - suffix_bits, budget)
                << np.uint64(suffix_bits)
                for budget in range(radius + 1)
            ],
        )
        stems_df = stems_df.withColumn("lead", shiftrightunsigned("stem", suffix_bits))
        # Fully expanded variants need no limit: the size of the Hamming ball bounds how many fingerprints share one.
        variant_counts = lit(
            [
                sum(math.comb(suffix_bits, n) for n in range(budget + 1))
                * bool(suffix_bits)
                for budget in range(radius + 1)
            ]
        )
        group_sizes_df = stems_df.groupBy("lead").agg(
            F.sum(get(variant_counts, flip_budget)).alias("variants")
        )
        hot_keys_df, num_hot_keys = materialize_and_count(
            group_sizes_df.where(col("variants") > max_task_variants)
        )
        flagged_df = join_skewed(
            stems_df,
            hot_keys_df,
            ["lead"],
            by=["fingerprint"],
            how="left",
            table_rows=num_hot_keys,
        )
        within_limit_df = (
            flagged_df.where("variants IS NULL").drop("variants")
            if num_hot_keys
            else stems_df
        )
        edge_dfs.append(
            map_groups(
                within_limit_df,
                ["lead"],
                partial(_meet, suffix_bits, max_distance),
                "a long, b long",
            )
        )
        if not num_hot_keys:
            break
        stems_df = flagged_df.where("variants IS NOT NULL")
    return reduce(DataFrame.unionByName, edge_dfs)


def _group_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    spark = documents.sparkSession
    fingerprint = batches.apply_text_udf(
        spark,
        partial(fingerprints, shingle_words=shingle_words),
        "long",
        text_or_empty(),
    )
    hashed_df = documents.select(
        corpus.document_key(), fingerprint.alias("fingerprint")
    )
    members_df = materialize(
        hashed_df.groupBy("document", "fingerprint").agg(F.count("*").alias("copies"))
    )
    # Each fingerprint explodes into dozens of stems, so use more partitions than the input size suggests.
    fingerprints_df = materialize(
        members_df.select("fingerprint")
        .distinct()
        .repartition(task_count(spark), "fingerprint")
    )
    components_df = find_connected_components(
        find_near_duplicate_edges(fingerprints_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = join_skewed(
        members_df, components_df, ["fingerprint"], by=["document"], how="left"
    )
    return corpus.assign_canonical_documents(
        joined_df.withColumn("root", coalesce("root", "fingerprint")), "root"
    )


def _expand_prefixes(
    stems_df: DataFrame, flip_budget: Column, masks_by_budget: list[np.ndarray]
) -> DataFrame:
    """Explode each stem into every extension of its prefix that the remaining bit-flip budget allows."""
    mask_literals = (
        ", ".join(f"{mask}L" for mask in masks.view(np.int64))
        for masks in masks_by_budget
    )
    mask_lookup = array(*(expr(f"array({literals})") for literals in mask_literals))
    exploded_df = stems_df.select(
        "fingerprint", "stem", explode(get(mask_lookup, flip_budget)).alias("flip")
    )
    return exploded_df.selectExpr("fingerprint", "stem ^ flip AS stem")


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all `width`-bit masks with up to `most` bits set."""
    position_sets = (
        positions
        for count in range(most + 1)
        for positions in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << position for position in positions) for positions in position_sets],
        np.uint64,
    )


def _meet(free: int, max_distance: int, _: Record, rows: Rows) -> Output:
    """Expand stems over their `free` low-order bits, and link near-duplicate fingerprints that share a variant.

    Fingerprints that share a variant are paired only with the one nearest to it. This preserves connectivity: a
    near-duplicate pair shares a variant within `max_distance // 2` of one of them, so the fingerprint nearest to
    that variant is within `max_distance` of both.
    """
    order = np.argsort(rows["fingerprint"])
    signed_hashes = rows["fingerprint"][order]
    hashes = signed_hashes.view(np.uint64)
    stems = rows["stem"][order].view(np.uint64)
    flip_budget = (max_distance + 1) // 2 - np.bitwise_count(hashes ^ stems)
    budget_groups = [
        (np.flatnonzero(flip_budget == budget), _bit_flip_masks(free, budget))
        for budget in np.unique(flip_budget).tolist()
    ]
    variants = np.concatenate(
        [(stems[indices, None] ^ masks).ravel() for indices, masks in budget_groups]
    )
    row_indices = np.concatenate(
        [indices.repeat(len(masks)) for indices, masks in budget_groups]
    )

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    shared_indices = order[
        np.append(equals_next, False) | np.append(False, equals_next)
    ]
    variants = variants[shared_indices]
    row_indices = row_indices[shared_indices]
    row_indices = row_indices[
        np.lexsort(
            (row_indices, np.bitwise_count(variants ^ hashes[row_indices]), variants)
        )
    ]
    nearest_indices = row_indices[np.searchsorted(variants, variants)]

    a, b = np.divmod(
        np.unique(nearest_indices * len(hashes) + row_indices), len(hashes)
    )
    within_distance = np.bitwise_count(hashes[a] ^ hashes[b]) <= max_distance
    roots = signed_hashes[
        component_labels(len(hashes), a[within_distance], b[within_distance])
    ]
    yield {
        "a": signed_hashes[roots != signed_hashes],
        "b": roots[roots != signed_hashes],
    }
