"""PII tests: high-confidence kinds are checked against Python regexes, learned kinds by example. All people are fictional."""

import hashlib
import random
import re

import numpy as np
import pytest

from terrafold.llm import queries
from terrafold.llm.expressions import text_or_empty
from terrafold.llm.personal_data import (
    SpanClassifier,
    candidates,
    find_personal_data,
    redact_personal_data,
)
from terrafold.llm.personal_rules import HIGH_CONFIDENCE_KINDS
from terrafold.llm.weak_supervision import PRIOR_ACCURACY, fit_label_model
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


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
EXAMPLES = {
    "Please write to Dr. Quillfeather about it.": [("name", "Quillfeather")],
    "Contact Maria Schmidt today.": [("name", "Maria Schmidt")],
    "My name is Oren T. Vasquith and I was born on 4 March 1981.": [
        ("name", "Oren T. Vasquith"),
        ("birthdate", "4 March 1981"),
    ],
    "They live at 12 Old Mill Road.": [("address", "12 Old Mill Road")],
    "Call (202) 555-0143.": [("telephone", "(202) 555-0143")],
    "ssn: 219-09-9999": [("ssn", "219-09-9999")],
    "iban DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
    "mail o.v [at] example [dot] org now": [("mailbox", "o.v [at] example [dot] org")],
    "ring +1 (202) 555-0143 now": [("phone", "+1 (202) 555-0143")],
    "Licensed under the Apache License, Version 2.0, published 2020-03-04 in New York.": [],
    "We took order 000-12-3456 and invoice 202-555-0143 to the Grand Canyon. Tom Tom Tom.": [],
}


def by_rules(text):
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_kinds_match_reference_regexes_on_random_text(spark):
    rng = random.Random(5)
    fragments = [
        *"a@b.c @x .org 1.2 .0255 .256 4111 1111 4111111111111111 +1 (202) 555-0143 00".split(),
        *"..   -+%😀a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(500)]
    result = sorted(find_personal_data(make_documents(spark, texts)).collect())
    spans = [
        [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in HIGH_CONFIDENCE_KINDS
        ]
        for row in result
    ]
    assert spans == list(map(by_rules, texts))
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == set(
        HIGH_CONFIDENCE_KINDS
    )


def test_sample_corpus_report_matches_reference_without_false_positives(spark):
    result = collect_by_id(queries.personal_data_spans(spark, get_sample_folder()))
    for document in read_sample_rows("documents"):
        row, expected = result[document["doc_id"]], by_rules(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in HIGH_CONFIDENCE_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )


@pytest.mark.parametrize("among_others", [False, True])
def test_classifier_detects_additional_spans(spark, among_others):
    background_texts = (
        [row["text"] for row in read_sample_rows("documents")] if among_others else []
    )
    result = sorted(
        find_personal_data(
            make_documents(spark, [*EXAMPLES, *background_texts])
        ).collect()
    )
    spans = {
        text: [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(EXAMPLES, result)
    }
    assert spans == EXAMPLES


def test_contradicted_labelling_function_gets_low_reliability(spark):
    corpus = make_documents(
        spark, ["released under James Version", "Dear Ilka Weber"] * 100
    )
    candidates_df = corpus.select(candidates(text_or_empty()).alias("candidates"))
    assert not uses_python_workers(candidates_df)
    reliabilities = SpanClassifier.fit(candidates_df).reliabilities
    assert (
        reliabilities["gazetteer_given_name"]
        < 0.6
        < PRIOR_ACCURACY
        < reliabilities["gazetteer_surname"]
    )


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = np.where(rng.random(40_000) < 0.35, 1, -1)[:, None]
    votes = np.where(
        rng.random((40_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    kinds = np.ones((len(counts), 1))
    model = fit_label_model(patterns, kinds, counts)
    assert [*model.accuracies, *model.shares] == pytest.approx(
        [*accuracies, 0.35], abs=0.015
    )


def test_classifier_learns_names_where_all_labelling_functions_abstain(spark):
    unlabelled_text = "we saw Ilka Vasquith there"
    training_texts = ["Dear Ilka Vasquith", "under the Apache License"] * 100
    assert (
        not find_personal_data(make_documents(spark, [unlabelled_text])).first().spans
    )
    result = collect_by_id(
        find_personal_data(make_documents(spark, [unlabelled_text, *training_texts]))
    )
    assert [span[:3] for span in result[0].spans] == [(7, 20, "name")]


def test_redaction_preserves_columns_and_surrounding_text(spark):
    corpus = make_documents(
        spark,
        ["😀 Dear Anna Weber, mail anna@example.org from 192.0.2.1.", "nothing", None],
    )
    redacted_df = redact_personal_data(corpus)
    assert redacted_df.columns == corpus.columns
    texts = [row.text for row in sorted(redacted_df.collect())]
    assert texts == ["😀 Dear [NAME], mail [EMAIL] from [IP].", "nothing", None]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "+1" + "-" * 300_000,
        "x@y" + ".z" * 100_000,
        "é 192.0.2.1" * 5000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(long_texts, 10)]
    result = find_personal_data(documents(spark, rows)).collect()
    assert ids(result) == ids(rows)
    assert {
        row.doc_id: (len(row.spans), row.spans[-1].end) for row in result if row.spans
    } == {
        13: (1, 200_003),
        14: (5000, 55_000),
    }
    assert find_personal_data(make_documents(spark, [])).collect() == []
