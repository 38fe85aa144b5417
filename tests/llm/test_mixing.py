"""Tests for source mixing: targets match an iterative reference allocation and the output matches its quotas."""

import math
import random
from collections import Counter

import pytest

from terrafold.llm import queries
from terrafold.llm.mixing import Mix, cyclic_weights, named_weights, prefix_sums
from terrafold.session import temporary_settings
from tests.llm.support import (
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
    table,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def count_tokens(text):
    return len((text or "").encode().split())


def compute_expected_quotas(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining_budget = (
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        {},
        sum(sizes.values()),
    )
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source], remaining_budget = (
                3 * sizes[source],
                remaining_budget - 3 * sizes[source],
            )
            del weights[source]


def assert_follows_targets(quotas, sources_and_texts):
    sizes, sampled_tokens = Counter(), Counter()
    for source, text in sources_and_texts:
        sizes[source] += count_tokens(text)
    targets = compute_expected_quotas(sizes)
    for row in quotas:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in quotas if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_sample_corpus_quotas_match_targets_to_nearest_word(spark):
    quotas = queries.source_mix(spark, get_sample_folder()).collect()
    rows = read_sample_rows("documents")
    assert sorted(row[:2] for row in quotas) == sorted(
        (row["doc_id"], count_tokens(row["text"])) for row in rows
    )
    assert_follows_targets(quotas, [(row["source"], row["text"]) for row in rows])


def test_redistributes_budget_above_caps_and_meets_quotas_under_any_partitioning(spark):
    rng = random.Random(3)
    sources = (
        ["Z"] * 3 + ["a"] * 25 + ["b"] * 400 + ["é"] * 60 + ["😀"] * 90 + [None] * 30
    )
    rows = [
        (n, "\t" + generate_text(n, rng.randrange(40)), None, source)
        for n, source in enumerate(sources)
    ]
    mix = Mix(documents(spark, rows), cyclic_weights([5, 2, 1]))
    quotas = sorted(mix.quotas().collect())
    assert_follows_targets(quotas, [(source, text) for _, text, _, source in rows])
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        assert (
            sorted(
                Mix(documents(spark, rows[::-1]), cyclic_weights([5, 2, 1]))
                .quotas()
                .collect()
            )
            == quotas
        )

    mixed_rows = mix.documents().collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and count_tokens(row.text) == row.words
            and row.key == "own"
        )
        word_counts[row.doc_id] += row.words
    assert word_counts == {row.doc_id: row.taken for row in quotas if row.taken}
    expected_epochs = [
        (row.doc_id, n)
        for row in quotas
        if row.taken
        for n in range(math.ceil(row.taken / row.size))
    ]
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == expected_epochs


def test_named_weights_with_reduced_budget(spark):
    rows = [
        (n, generate_text(n, 10), None, ("web", "books", "spam")[n % 3])
        for n in range(60)
    ]
    quotas = Mix(
        documents(spark, rows), named_weights({"web": 1, "books": 3}), budget_share=0.5
    ).quotas()
    assert dict(quotas.groupBy("source").sum("taken").collect()) == {
        "web": 75,
        "books": 225,
        "spam": 0,
    }
    with pytest.raises(ValueError, match="weight"):
        Mix(documents(spark, rows), named_weights({"web": -1}))


def test_prefix_sums_carry_across_range_partitions(spark):
    df = table(
        spark,
        "group int, place int, amount long",
        [(int(n >= 900), n, 2) for n in range(1000)],
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        result = prefix_sums(df, ["group"], ["place"], ["amount"]).collect()
    assert {row.place: row.amount_before for row in result} == {
        n: 2 * (n % 900) for n in range(1000)
    }


def test_handles_edge_case_rows(spark):
    quotas = (
        Mix(documents(spark, make_edge_case_rows()), cyclic_weights([5, 2, 1]))
        .quotas()
        .collect()
    )
    assert ids(quotas) == ids(make_edge_case_rows())
    assert sorted(row.taken for row in quotas) == sorted(
        count_tokens(text) for _, text in make_edge_case_rows()
    )


def test_duplicate_rows_at_budget_cutoff_get_equal_quotas(spark):
    mix = Mix(
        documents(spark, [(1, generate_text(1, 10))] * 4),
        named_weights({None: 1}),
        budget_share=0.25,
    )
    assert [row.taken for row in mix.quotas().collect()] == [2] * 4


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    mix = Mix(make_documents(spark, texts), cyclic_weights([1]))
    assert [(row.target, row.taken) for row in mix.quotas().collect()] == [
        (0, 0)
    ] * len(texts)
    assert mix.documents().collect() == []
