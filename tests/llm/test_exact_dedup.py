"""Tests for block-based exact deduplication, using direct text comparison as the reference."""

import hashlib
import random
import re

import duckdb
import pytest

from terrafold.llm import exact_dedup, queries
from terrafold.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    get_sample_folder,
)


def compute_expected_duplicates(texts):
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return [
        (
            n,
            normalised.index(x),
            normalised.count(x),
            n == normalised.index(x),
            hashlib.sha256(x.encode()).hexdigest(),
        )
        for n, x in enumerate(normalised)
    ]


def test_sample_corpus_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{get_sample_folder()}/documents.parquet").create_view(
        "documents"
    )
    result = queries.exact_duplicate_groups(spark, get_sample_folder()).collect()
    assert sorted(map(tuple, result)) == sorted(
        connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )


@pytest.mark.parametrize("sort_runs", [2, exact_dedup.SORT_RUNS])
def test_small_blocks_distinguish_texts_in_same_sort_run(spark, sort_runs):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "ab", "é", " ", "\n"], k=rng.randrange(9)))
        for _ in range(600)
    ]
    texts += ["ab" * n for n in range(10)] + [
        None,
        "a\0",
        "a",
        "a b",
        "a\x0b\x0c\rb",
        "a\xa0b",
        " a b",
        "A b",
    ]
    result = find_exact_duplicates(
        make_documents(spark, texts), block_bytes=2, sort_runs=sort_runs
    ).collect()
    assert sorted(row[:5] for row in result) == compute_expected_duplicates(texts)


def test_large_duplicate_group_is_split_across_runs_with_partition_independent_results(
    spark, monkeypatch
):
    original_materialize = exact_dedup.materialize_and_measure
    share_counts = []

    def materialize_spy(df, **metric_exprs):
        materialized_df, metrics = original_materialize(df, **metric_exprs)
        share_counts.append(metrics.get("shares", 0))
        return materialized_df, metrics

    monkeypatch.setattr(exact_dedup, "materialize_and_measure", materialize_spy)
    corpus = make_documents(
        spark, ["the same text"] * 1500 + [f"text {n}" for n in range(300)]
    )
    first, second = (
        sorted(
            find_exact_duplicates(
                corpus.repartition(num_partitions), block_bytes=8
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert first == second
    assert {(row.keep_id, row.group_size) for row in first[:1500]} == {(0, 1500)}
    assert max(share_counts) >= 20


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, make_edge_case_rows()[8][1]),
        (9, make_edge_case_rows()[8][1] + "x"),
        (10, make_edge_case_rows()[7][1]),
    ]
    corpus = documents(spark, rows)
    result = find_exact_duplicates(corpus, block_bytes=1 << 16).collect()
    assert ids(result) == ids(rows)
    assert ids(row for row in result if not row.kept) == [2, 4, 8, None]
    assert {row.keep_id for row in result if row.group_size == 2} == {1, 4, 6, 10}
    deduplicated_df = drop_exact_duplicates(corpus, block_bytes=1 << 18)
    assert deduplicated_df.columns == corpus.columns
    assert ids(deduplicated_df.collect()) == ids(row for row in result if row.kept)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
