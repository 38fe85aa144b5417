"""Tests for saving and loading fitted models."""

import numpy as np
import pytest

from terrafold.llm import models
from terrafold.llm.__main__ import main
from terrafold.llm.corpus import read_corpus_table, read_labels
from terrafold.llm.language import fit_language_model
from tests.llm.support import (
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    get_sample_folder,
)

FAST_TRAINING_OPTIONS = {
    "language": {},
    "main_text": {"layouts": 50, "steps": 50},
    "quality": {"steps": 9},
    "toxicity": {"steps": 9},
}


@pytest.mark.parametrize("name", models.LEARNERS)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, name):
    learner = models.LEARNERS[name]
    folder = get_sample_folder()
    labels = [read_labels(spark, folder, learner.label)] if learner.label else []
    model = learner.fit(
        read_corpus_table(spark, folder, learner.table),
        *labels,
        **FAST_TRAINING_OPTIONS[name],
    )
    models.save_model(spark, model, f"{tmp_path}/model.npz")
    predictions = collect_by_id(
        models.predict(spark, folder, models.load_model(spark, f"{tmp_path}/model.npz"))
    )
    assert predictions == collect_by_id(models.predict(spark, folder, model))
    assert len({row[-1] for row in predictions.values()}) > 10


def test_saves_empty_model_and_rejects_overwrite(spark, tmp_path):
    empty_model = fit_language_model(make_documents(spark, []))
    path = f"{tmp_path}/model.npz"
    models.save_model(spark, empty_model, path)
    assert models.load_model(spark, path).languages == ()
    with pytest.raises(FileExistsError):
        models.save_model(spark, empty_model, path)


def test_load_rejects_non_model_archive(spark, tmp_path):
    np.savez(tmp_path / "other.npz", heights=np.zeros(3))
    with pytest.raises(ValueError, match="no model"):
        models.load_model(spark, f"{tmp_path}/other.npz")


def test_cli_trains_model_and_predicts_on_unlabelled_batch(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate(["ka", "el"] * 10)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/first/documents.parquet")
    make_documents(
        spark, [generate_text(50, 30, "el"), generate_text(51, 30), None]
    ).write.parquet(f"{tmp_path}/later/documents.parquet")
    main(
        [
            "train",
            "language",
            "--input",
            f"{tmp_path}/first",
            "--output",
            f"{tmp_path}/model.npz",
        ]
    )
    main(
        [
            "predict",
            "--model",
            f"{tmp_path}/model.npz",
            "--input",
            f"{tmp_path}/later",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert [
        row.lang_pred for row in sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    ] == ["el", "ka", "und"]
