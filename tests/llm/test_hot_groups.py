"""Data skew tests: a hot key holds a third of the rows, and the other join side is treated as too large to broadcast."""

from collections import Counter

from terrafold.llm import simhash
from terrafold.llm.components import find_connected_components
from terrafold.llm.corpus import SCHEMAS
from terrafold.llm.decontamination import find_leaks
from terrafold.llm.exact_dedup import find_exact_duplicates
from terrafold.llm.mixing import Mix, cyclic_weights
from tests.llm.support import documents, make_documents, generate_text, table

SHARE = 20
TEXTS = [generate_text(n if n % 3 else 0, 30) for n in range(900)]
EXPECTED_CANONICAL_IDS = [(n, n if n % 3 else 0) for n in range(900)]


def test_exact_dedup_handles_large_duplicate_group(spark, largest_share):
    get_max_task_rows = largest_share(SHARE)
    assert (
        sorted(
            row[:2]
            for row in find_exact_duplicates(make_documents(spark, TEXTS)).collect()
        )
        == EXPECTED_CANONICAL_IDS
    )
    assert get_max_task_rows() < 2 * SHARE


def test_simhash_handles_hot_fingerprint(spark, largest_share):
    get_max_task_rows = largest_share(SHARE)
    result = simhash.find_near_duplicates(make_documents(spark, TEXTS)).collect()
    assert (
        sorted((row.doc_id, row.component_id) for row in result)
        == EXPECTED_CANONICAL_IDS
    )
    assert get_max_task_rows() < 2 * SHARE


def test_simhash_handles_hot_fingerprint_prefix(spark, largest_share):
    get_max_task_rows = largest_share(SHARE)
    edges = simhash.find_near_duplicate_edges(
        spark.range(128).selectExpr("shiftleft(id, 44) AS fingerprint"), 1, 3000
    )
    assert sorted(map(tuple, find_connected_components(edges).collect())) == [
        (n << 44, 0) for n in range(1, 128)
    ]
    assert get_max_task_rows() < 2 * SHARE


def test_connected_components_handles_high_degree_node(spark, largest_share):
    get_max_task_rows = largest_share(SHARE)
    roots = find_connected_components(
        table(spark, "a long, b long", [(200, leaf) for leaf in range(400)])
    )
    assert sorted(map(tuple, roots.collect())) == [(node, 0) for node in range(1, 400)]
    assert get_max_task_rows() < 2 * SHARE


def test_mixing_handles_hot_source(spark, largest_share):
    corpus = documents(
        spark,
        [
            (n, generate_text(n, 10), None, f"site {n % 40}" if n % 3 else None)
            for n in range(900)
        ],
    )
    expected = sorted(Mix(corpus, cyclic_weights([5, 2, 1])).quotas().collect())
    get_max_task_rows = largest_share(SHARE)
    mix = Mix(corpus, cyclic_weights([5, 2, 1]))
    assert sorted(mix.quotas().collect()) == expected
    word_counts = Counter(
        dict(mix.documents().groupBy("doc_id").sum("words").collect())
    )
    assert word_counts == Counter({row.doc_id: row.taken for row in expected})
    assert get_max_task_rows() < 2 * SHARE


def test_decontamination_handles_hot_item_with_common_phrase(spark, largest_share):
    get_max_task_rows = largest_share(SHARE)
    questions = [
        f"{generate_text(77, 7, 'el')} {generate_text(seed, 6, 'br')}"
        for seed in range(40)
    ]
    corpus = make_documents(
        spark, [text if n % 3 else questions[7] for n, text in enumerate(TEXTS)]
    )
    result = find_leaks(
        corpus, table(spark, SCHEMAS["benchmark"], enumerate(questions))
    ).collect()
    assert sorted(row[:3] for row in result) == [(n, 7, 1.0) for n in range(0, 900, 3)]
    assert get_max_task_rows() < 2 * SHARE
