"""Leaks of benchmark items, verbatim and re-parameterised. The questions are made up for the test."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from terrafold.llm import bloom, decontamination, queries, templates
from terrafold.llm.corpus import SCHEMAS
from terrafold.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
    table,
)

QUESTION = "{a} walks {x} {u} to meet {b}, and then {a} walks {y} {u} with {b}; how much more than {x} did {a} walk?"
ORIGINAL = QUESTION.format(a="Tom", b="Mia", x=12, y=3.5, u="km")
STATEMENT = "the sum of the inner angles of any triangle in the plane equals a pair of right angles"
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, STATEMENT),
    (3, None),
    (4, ""),
    (5, "too short"),
    (None, "1 2 3 4 5 6 7"),
]
CASES = {
    "verbatim": (ORIGINAL, True),
    "shouted": (ORIGINAL.upper(), True),
    "as a headline": (STATEMENT.title(), True),
    "respaced": (STATEMENT.replace(" ", " |\n"), True),
    "one word changed": (STATEMENT.replace("triangle", "trigon"), True),
    "new values": (
        QUESTION.format(a="Aylin", b="José", x="1,200", y="seven", u="miles"),
        True,
    ),
    "new numbers in lower case": (
        QUESTION.format(a="tom", b="mia", x=9, y=4, u="feet"),
        True,
    ),
    "slots filled at random": (
        "Al walks 1 km to meet Bo, and then Cy walks 2 ft with Di; how much more than 3 did Ed walk?",
        False,
    ),
    "a shared phrase": ("the sum of the inner angles of a square is larger", False),
    "only numbers": ("9 8 7 6 5 4 3 2 1 too short", False),
}
REWRITES = {
    "Tom has 5 apples and buys 3 more from Mia. How many apples does Tom have now?": [
        "Question: Jean-Luc has sixteen apples and buys twenty-five more from Ana Maria. How many apples does"
        " Jean-Luc have now?",
        "JJ has two hundred apples and buys 3 million more from O'Neil. How many apples does JJ have now?",
    ],
    "A train travels 120 km in 2 hours. What is its speed in km per hour?": [
        "A train travels 300m in 15s. What is its speed in m/s?",
        "A train travels 45 nautical miles in 90 minutes. What is its speed in mph?",
    ],
    "Convert 12 kilograms to grams, and give the answer in grams to the nearest whole number.": [
        "Convert 7 pounds to ounces, and give the answer in ounces to the nearest whole number."
    ],
    "Sara earns $12 an hour. Yesterday she worked 50 minutes. How much did Sara earn?": [
        "Paul earns 15 euros an hour. Yesterday he worked 4 hours. How much did Paul earn?"
    ],
    "A shirt costs 20 dollars and is reduced by 15 percent in a sale. What is the new price?": [
        "A shirt costs $35 and is reduced by 10% in a sale. What is the new price?"
    ],
    "Let $x$ be $5 + y$, where $y$ is odd. Is $x$ even?": [
        "let x be 9 + y, where y is odd. is x even?"
    ],
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(max_broadcast_windows=0, max_task_windows=2)]
)
def test_flags_contaminated_passages(spark, benchmark, rules):
    corpus = make_documents(
        spark,
        [
            f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}"
            for passage, _ in CASES.values()
        ],
    )
    result = dict(
        zip(CASES, sorted(flag_contaminated(corpus, benchmark, rules).collect()))
    )
    assert {case: row.contaminated for case, row in result.items()} == {
        case: is_leak for case, (_, is_leak) in CASES.items()
    }
    assert [case for case, row in result.items() if row.reparameterised] == [
        "new values",
        "new numbers in lower case",
    ]


def test_multi_token_values_map_to_single_slots(spark):
    texts = [
        "Mary Ann pays $twenty-five for Two Square Miles. Then she",
        None,
        "<b> = $5 Six Al-Bo",
    ]
    result = sorted(
        templates.extract_templates(make_documents(spark, texts), "doc_id").collect()
    )
    assert [" ".join(row.template) for row in result] == [
        "mary ann pays <number> for <number> <unit> then <pronoun>",
        "<name> pays <number> <unit> for <number> <unit> <name> <pronoun>",
        "",
        "",
        "b <number> al bo",
        "b <number> <unit> <name>",
    ]
    assert all(len(row.tokens) == len(row.template) for row in result)


def test_reparameterised_questions_match_fully_in_any_value_format(spark):
    rewrites = [
        (item_id, text)
        for item_id, variants in enumerate(REWRITES.values())
        for text in variants
    ]
    corpus = make_documents(
        spark,
        [
            f"{generate_text(1, 30)}. {text} {generate_text(2, 30)}"
            for _, text in rewrites
        ],
    )
    result = sorted(
        find_leaks(
            corpus, table(spark, SCHEMAS["benchmark"], enumerate(REWRITES))
        ).collect()
    )
    assert [row[:3] for row in result] == [
        (doc_id, item_id, 1.0) for doc_id, (item_id, _) in enumerate(rewrites)
    ]
    assert all(row.changed_slots for row in result)


def test_leaks_report_item_id_and_changed_slot_count(spark, benchmark):
    text = f"{STATEMENT}. {QUESTION.format(a='Tom', b='Eva', x=12, y=8, u='km')}"
    assert sorted(
        map(tuple, find_leaks(make_documents(spark, [text]), benchmark).collect())
    ) == [(0, 1, 1, 3), (0, 2, 1, 0)]


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_windows": 0, "max_task_windows": 20}]
)
def test_common_phrase_counts_towards_leaks_without_joining_unrelated_documents(
    spark, calls, limits
):
    phrase = "which of the following statements is true of"
    preamble = generate_text(77, 15, "el")
    questions = [f"{phrase} {generate_text(seed, 6, 'br')}" for seed in range(100)]
    # The shared preamble is long enough to count as a leak on its own.
    preamble_questions = [
        f"{preamble} {generate_text(seed, 9, 'br')}" for seed in range(100, 140)
    ]
    items = table(
        spark, SCHEMAS["benchmark"], enumerate(questions + preamble_questions)
    )
    clean_texts = [
        f"{generate_text(seed, 20)} {phrase} {generate_text(seed + 1, 20)}"
        for seed in range(200)
    ]
    corpus = make_documents(spark, [questions[7], preamble, *clean_texts])

    hit_dfs = calls(decontamination, "_hits")
    result = sorted(find_leaks(corpus, items, MatchRules(**limits)).collect())
    assert result == sorted(
        find_leaks(corpus, items, MatchRules(max_window_items=1000)).collect()
    )
    assert [row[:3] for row in result] == [
        (0, 7, 1.0),
        *((1, item_id, 15 / 24) for item_id in range(100, 140)),
    ]
    assert [df.where("document.doc_id > 1").count() for df in hit_dfs] == [
        0,
        200 * 100 * 3 * 2,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).select("id", xxhash64("id").alias("hash"))
    keys_df = spark.range(50_000).select(xxhash64("id").alias("hash"))

    def count_passing_rows(**options):
        return (
            bloom.apply_bloom_filter(df, keys_df, "hash", 50_000, **options)
            .selectExpr("count_if(id < 50000)", "count(*)")
            .first()
        )

    matches, total = count_passing_rows()
    assert matches == 50_000 and total - matches < 0.01 * 350_000
    assert count_passing_rows(max_pages=1)[0] == 50_000


def test_sample_corpus_matches_substring_search(spark):
    def normalise_text(row):
        return " " + " ".join(re.findall(r"\w+", row["text"].lower())) + " "

    items = list(map(normalise_text, read_sample_rows("benchmark")))
    texts = {
        row["doc_id"]: normalise_text(row) for row in read_sample_rows("documents")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    result = collect_by_id(queries.benchmark_contamination(spark, get_sample_folder()))
    assert {doc_id: row.n_items for doc_id, row in result.items()} == expected
    assert any(expected.values())


def test_handles_edge_case_rows(spark, benchmark):
    contaminated_rows = [
        (8, f"{generate_text(8, 60_000)} {ORIGINAL}"),
        (9, STATEMENT),
        (9, STATEMENT),
        (None, f"{ORIGINAL} " * 300),
    ]
    corpus = documents(spark, make_edge_case_rows() + contaminated_rows)
    result = flag_contaminated(corpus, benchmark).collect()
    assert ids(row for row in result if row.contaminated) == ids(contaminated_rows)
    clean_df = drop_contaminated(corpus, benchmark)
    assert clean_df.columns == corpus.columns
    assert (
        ids(clean_df.collect())
        == ids(row for row in result if not row.contaminated)
        == ids(make_edge_case_rows())
    )


def test_handles_empty_input(spark, benchmark):
    assert flag_contaminated(make_documents(spark, []), benchmark).collect() == []
    assert (
        not flag_contaminated(
            make_documents(spark, [ORIGINAL]), benchmark.where("false")
        )
        .first()
        .contaminated
    )
