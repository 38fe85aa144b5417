"""Tests for language identification: string kernel correctness and held-out accuracy."""

import zlib

import numpy as np
import pytest

from terrafold.llm import language, queries
from terrafold.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 5 + n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    return fit_language_model(
        documents(spark, [*rows, (100, None, "xx"), (101, "no label")]), landmarks=40
    )


def test_presence_vector_dot_products_equal_blended_spectrum_kernel(monkeypatch):
    # Use enough buckets to avoid hash collisions between these n-grams.
    monkeypatch.setattr(language, "NGRAM_BITS", 22)

    def extract_ngrams(text):
        return {
            f" {text}   "[start : start + n]
            for start in range(len(text) + 1)
            for n in language.NGRAM_ORDERS
        }

    texts = ["banana band", "bandana", "κάτι άλλο"]
    ngram_sets = list(map(extract_ngrams, texts))
    vectors = language.ngram_presence_vectors([text.upper() for text in texts])
    expected = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets]
            for a in ngram_sets
        ]
    )
    assert vectors @ vectors.T == pytest.approx(expected, abs=1e-6)


def test_nystrom_ridge_is_exact_when_all_rows_are_landmarks():
    vectors = language.ngram_presence_vectors(
        [generate_text(n, 8) for n in range(20)]
    ).astype(float)
    kernel = vectors @ vectors.T
    targets = np.eye(2)[np.arange(20) % 2]
    expected = np.linalg.solve(kernel + 0.1 * np.eye(20), targets)
    assert language.nystrom_ridge(kernel, kernel, targets, 0.1) == pytest.approx(
        expected
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    result = collect_by_id(queries.document_languages(spark, get_sample_folder()))
    rows = read_sample_rows("documents")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and 0 <= row.score <= 1
        for doc_id, row in result.items()
    )
    assert (
        np.mean(
            [
                result[r["doc_id"]].lang_pred == r["lang"]
                for r in rows
                if result[r["doc_id"]].held_out
            ]
        )
        >= 0.98
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, 'el')} {generate_text(2, 9000, 'br')} {generate_text(3, 3000, 'ka')}"
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "br"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (8, "12 + 3 = 15 😀"),
        (9, generate_text(9, 20, "el")),
    ]
    corpus = documents(spark, rows)
    result = identify_languages(corpus, model).collect()
    assert ids(row for row in result if row[1:] == ("und", 0)) == [1, 2, 3, 8]
    assert ids(row for row in result if row.lang_pred == "ka") == [
        4,
        4,
        5,
        5,
        6,
        7,
        None,
    ]
    assert ids(filter_by_language(corpus, model).collect()) == [
        4,
        4,
        5,
        5,
        6,
        7,
        9,
        None,
    ]
    assert (
        filter_by_language(corpus, model, languages=["el"]).collect()
        == corpus.where("doc_id = 9").collect()
    )


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    corpus = make_documents(spark, ["some words", "123"])
    empty_model = fit_language_model(corpus)
    assert {row[1:] for row in identify_languages(corpus, empty_model).collect()} == {
        ("und", 0)
    }
    assert ids(filter_by_language(corpus, empty_model).collect()) == [0]
    assert identify_languages(make_documents(spark, []), model).collect() == []
