"""Test secret rules against Python regexes and entropy against its definition. All secrets are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from terrafold.llm import queries
from terrafold.llm.secret_scan import (
    BASE64,
    RULE_KINDS,
    AllowList,
    find_secrets,
    peak_entropy,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    uses_python_workers,
    get_sample_folder,
    read_sample_rows,
)

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_rules(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(seed, alphabet=string.ascii_letters + string.digits, length=32):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_high_entropy_secrets(spark, texts, **options):
    rows = sorted(find_secrets(make_documents(spark, texts), **options).collect())
    return [
        [
            texts[row.doc_id][span.start : span.end]
            for span in row.spans
            if span.kind == "entropy"
        ]
        for row in rows
    ]


def test_rules_match_python_regexes_on_random_text(spark):
    rng = random.Random(4)
    fragments = [
        *"token PassWd api_key APIKEY ſecret AKIA AKIAQ7ZP2W9X 0a1b2c3d4e5f abc".split(),
        *"=:  '\"😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    actual = sorted(find_secrets(make_documents(spark, texts)).collect())
    spans = [
        [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in RULE_KINDS
        ]
        for row in actual
    ]
    assert spans == list(map(by_rules, texts))
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == set(RULE_KINDS)


def test_report_matches_python_regexes_on_sample_corpus(spark):
    report_df = queries.secret_spans(spark, get_sample_folder())
    assert not uses_python_workers(report_df)
    rows_by_id = collect_by_id(report_df)
    for document in read_sample_rows("documents"):
        row, expected = rows_by_id[document["doc_id"]], by_rules(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected) for kind in RULE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    values = [
        "a" * 20,
        *(random_token(n, BASE64.alphabet[: 2 + n], 20 + n) for n in range(60)),
    ]
    actual = (
        make_documents(spark, values)
        .select("doc_id", peak_entropy(col("text"), BASE64.alphabet, 20))
        .collect()
    )
    expected = [
        max(entropy(value[start : start + 20]) for start in range(len(value) - 19))
        for value in values
    ]
    assert [bits for _, bits in sorted(actual)] == pytest.approx(expected, abs=1e-9)


def test_detects_random_tokens_of_each_alphabet_even_with_padding(spark):
    alphabets = (
        "0123456789ABCDEF",
        string.ascii_uppercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    )
    tokens = [
        random_token(seed, alphabet) for alphabet in alphabets for seed in range(100)
    ]
    tokens.append("A" * 200 + random_token(1) + "A" * 200)
    actual = find_high_entropy_secrets(
        spark, [f"é😀 use {token}, please" for token in tokens]
    )
    assert sum(spans == [token] for spans, token in zip(actual, tokens)) >= 0.97 * len(
        tokens
    )
    assert actual[-1] == tokens[-1:]


def test_allow_list_suppresses_false_positives(spark):
    benign_texts = [
        "id 3f9a1c7e-52bd-4e08-9a6f-d41b7c20e583",
        f"commit {random_token(2, '0123456789abcdef', 40)}",
        f"data:image/png;base64,{random_token(3, length=80)}",
        f"key {random_token(4)}EXAMPLE",
        "QuickBrownFoxJumpingOverLazyDogs2 in src/main/java/org/quickly/Widget9",
        string.ascii_letters + string.digits,
        "Donaudampfschifffahrtsgesellschaftskapitaen",
    ]
    assert not any(find_high_entropy_secrets(spark, benign_texts))
    assert all(
        find_high_entropy_secrets(
            spark, benign_texts[1:-1], allow=AllowList((), (), 1.0)
        )
    )
    assert not any(
        find_high_entropy_secrets(
            spark, [f"pk_{random_token(5)}"], allow=AllowList(values=("^pk_",))
        )
    )


def test_overlapping_spans_are_redacted_once(spark):
    text = f"😀 token = '{random_token(6, '0123456789abcdef')}' and {random_token(7)}."
    assert (
        find_secrets(make_documents(spark, [text])).first().redacted
        == "😀 [ASSIGN]' and [ENTROPY]."
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "é passwd=made-up " * 20_000),
        (9, "token" + " " * 300_000),
        (10, "0f" * 20_000),
    ]
    actual = find_secrets(documents(spark, rows)).collect()
    assert ids(actual) == ids(rows)
    assert {
        row.doc_id: (len(row.spans), row.spans[-1].end) for row in actual if row.spans
    } == {
        8: (20_000, 17 * 20_000 - 1),
        10: (1, 40_000),
    }
    assert find_secrets(make_documents(spark, [])).collect() == []
