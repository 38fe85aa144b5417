"""Tests for training data sampling and the toxicity and quality classifiers. The insults are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terrafold.llm import queries, toxicity
from terrafold.llm.quality import fit_quality_model, score_quality
from terrafold.llm.sampling import SampleLimits, draw_balanced_sample
from terrafold.llm.toxicity import fit_toxicity_model, score_toxicity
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

INSULTS = ["grobnik", "grobnul", "vexwad", "plonkard"]


def labels(spark, values):
    return table(spark, "doc_id long, label int", enumerate(values))


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(2):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


def spoilt(seed):
    # Generate low-quality text by uppercasing words, appending symbols or repeating words.
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        "{}###".format,
        "{0} {0} {0}".format,
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_text(seed, 20 + seed % 50).split()))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        generate_toxic_text(n) if n % 2 else generate_text(n, 80) for n in range(400)
    ]
    return fit_toxicity_model(
        make_documents(spark, texts), labels(spark, [0, 1] * 200), steps=40
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [generate_text(n, 20 + n % 150) if n % 2 else spoilt(n) for n in range(300)]
    return fit_quality_model(
        make_documents(spark, texts), labels(spark, [0, 1] * 150), steps=100
    )


def test_sample_is_bounded_balanced_and_deterministic(spark):
    corpus = make_documents(
        spark, [None, "x" * 5000, *(generate_text(n, 10) for n in range(2998))]
    )
    labels_df = labels(spark, [1] * 200 + [0] * 2700 + [None] * 100)
    first, second = (
        draw_balanced_sample(
            corpus.repartition(n), labels_df, SampleLimits(200, 40_000)
        )
        for n in (1, 5)
    )
    assert first == second and first.class_sizes == {0: 2700, 1: 200}
    assert (
        len(first.rows) <= 200
        and min(Counter(first.labels).values()) >= 75
        and min(ids(first.rows)) > 1
    )
    assert (
        2900
        < sum(
            len(row.text)
            for row in draw_balanced_sample(
                corpus, labels_df, SampleLimits(200, 3000)
            ).rows
        )
        <= 3000
    )


@pytest.mark.parametrize(
    "query, column, fold, folds, least",
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.75),
        (queries.quality_scores, "quality", 2, 4, 0.9),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, tmp_path, query, column, fold, folds, least
):
    results = collect_by_id(query(spark, get_sample_folder()))
    label_rows = read_sample_rows("labels")
    for doc_id, row in results.items():
        assert row.held_out == (
            zlib.crc32(b"%d" % doc_id) % folds == fold
        ) and row.predicted == (row.score >= 0.7)
    held_out = [row for row in label_rows if results[row["doc_id"]].held_out]
    y_true, y_pred = np.array(
        [(row[column], results[row["doc_id"]].predicted) for row in held_out]
    ).T
    assert (
        np.mean([np.mean(y_pred[y_true == label] == label) for label in (0, 1)])
        >= least
    )

    flipped_labels = [
        row | {column: 1 - row[column]} if results[row["doc_id"]].held_out else row
        for row in label_rows
    ]
    schema = pq.read_schema(f"{get_sample_folder()}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    masked_documents = [
        row | {"lang": "xx", "source": "xx"} for row in read_sample_rows("documents")
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_documents), tmp_path / "documents.parquet"
    )
    assert collect_by_id(query(spark, str(tmp_path))) == results


def test_windows_overlap_and_cover_every_word():
    word_counts = [0, 1, 32, 33, 56, 57, 500]
    windows = toxicity.TextWindows.of(
        pa.array([generate_text(count, count) for count in word_counts])
    )
    ends = windows.starts + windows.lengths
    assert {
        index for start, end in zip(windows.starts, ends) for index in range(start, end)
    } == set(range(sum(word_counts)))
    assert (windows.words.owners[ends - 1] == windows.owners).all()
    assert (windows.starts[1:] < ends[:-1])[np.diff(windows.owners) == 0].all()


def test_detects_unseen_insult_variant_at_end_of_long_text(spark, toxicity_model):
    clean_text = generate_text(1000, 30_000)
    results = collect_by_id(
        score_toxicity(
            make_documents(
                spark,
                [clean_text, f"{clean_text} GROBNISH!", generate_toxic_text(1001)],
            ),
            toxicity_model,
        )
    )
    assert results[0].score < 0.3 and min(results[1].score, results[2].score) > 0.7


def test_corrupted_texts_score_low_even_with_clean_prefix(spark, quality_model):
    texts = [
        generate_text(1000, 60),
        *map(spoilt, (1001, 1002, 1003)),
        f"{generate_text(1, 2000)} " + f"{spoilt(1002)} " * 2000,
    ]
    scores = [
        row.score
        for row in sorted(
            score_quality(make_documents(spark, texts), quality_model).collect()
        )
    ]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.5


def test_quality_model_uses_metadata_when_texts_are_similar(spark):
    corpus = documents(
        spark,
        [
            (n, generate_text(n, 30), None, ("forum", "library")[n % 2])
            for n in range(220)
        ],
    )
    model = fit_quality_model(
        corpus, labels(spark, [0, 1] * 100), metadata=["source"], steps=100
    )
    unlabelled_results = score_quality(corpus.where("doc_id >= 200"), model).collect()
    assert all(round(row.score) == row.doc_id % 2 for row in unlabelled_results)


def test_scoring_handles_edge_cases_and_empty_input(
    spark, toxicity_model, quality_model
):
    corpus = documents(spark, make_edge_case_rows())
    for score, model in (
        (score_toxicity, toxicity_model),
        (score_quality, quality_model),
    ):
        results = score(corpus, model).collect()
        assert ids(row for row in results if 0 <= row.score <= 1) == ids(
            make_edge_case_rows()
        )
        assert [dict(results)[1], dict(results)[2]] == pytest.approx(
            [score(make_documents(spark, [None]), model).first()[1]] * 2
        )
        assert score(make_documents(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents(spark, [" "]), toxicity_model).first().score == 0
    )


@pytest.mark.parametrize(
    "fit, score",
    [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)],
)
def test_fits_edge_case_rows_with_no_labels_or_single_class(spark, fit, score):
    corpus = documents(spark, make_edge_case_rows())
    test_df = make_documents(spark, [generate_text(4, 30)])
    assert score(test_df, fit(corpus, labels(spark, [None] * 8))).first().score == 0.5
    assert (
        score(test_df, fit(corpus, labels(spark, [0] * 8), steps=10)).first().score
        < 0.5
    )
