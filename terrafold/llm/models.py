"""Train, save and load models for batch inference on documents.

A model is a dataclass of arrays, numbers, strings and nested dataclasses. It is serialized as a single NumPy
archive, without pickle, to any file system Spark can access. Model size is independent of the corpus.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, is_dataclass
from typing import Any, get_origin, get_type_hints

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from terrafold import storage
from terrafold.llm.corpus import read_corpus_table, read_labels
from terrafold.llm.language import LanguageModel, fit_language_model, identify_languages
from terrafold.llm.main_text import BlockLabeller, extract_main_text, fit_block_labeller
from terrafold.llm.quality import QualityModel, fit_quality_model, score_quality
from terrafold.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

Model = LanguageModel | BlockLabeller | QualityModel | ToxicityModel


@dataclass(frozen=True)
class Learner:
    """A model class (`kind`) with its `fit` and `apply` functions, input `table` and optional target `label`."""

    kind: type
    fit: Callable[..., Model]
    apply: Callable[[DataFrame, Any], DataFrame]
    table: str = "documents"
    label: str | None = None


LEARNERS = {
    "language": Learner(LanguageModel, fit_language_model, identify_languages),
    "main_text": Learner(
        BlockLabeller, fit_block_labeller, extract_main_text, table="pages"
    ),
    "quality": Learner(QualityModel, fit_quality_model, score_quality, label="quality"),
    "toxicity": Learner(
        ToxicityModel, fit_toxicity_model, score_toxicity, label="toxic"
    ),
}
_NAMES = {learner.kind: name for name, learner in LEARNERS.items()}


def train(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Fit one of the `LEARNERS` on the tables in `data_dir`, with no holdout set."""
    learner = LEARNERS[name]
    labels = [read_labels(spark, data_dir, learner.label)] if learner.label else []
    return learner.fit(read_corpus_table(spark, data_dir, learner.table), *labels)


def predict(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """Apply a model to every row of its input table. Labels are not required."""
    learner = LEARNERS[_NAMES[type(model)]]
    return learner.apply(read_corpus_table(spark, data_dir, learner.table), model)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model atomically to a new file. An existing file is never overwritten."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **dict(_flatten(model, _NAMES[type(model)])))
    storage.create_file(spark, storage.qualify_path(spark, path), buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. Its predictions are identical to the original's."""
    with np.load(
        io.BytesIO(storage.read_file(spark, path)), allow_pickle=False
    ) as archive:
        name = min(archive, default="").partition("/")[0]
        if name not in LEARNERS:
            raise ValueError(f"{path} holds no model")
        return _unflatten(LEARNERS[name].kind, name, archive)


def _flatten(value: Any, path: str) -> Iterator[tuple[str, np.ndarray]]:
    fields = vars(value) if is_dataclass(value) else value
    if isinstance(fields, dict):
        for key, field_value in fields.items():
            yield from _flatten(field_value, f"{path}/{key}")
    else:
        yield path, np.asarray(value)


def _unflatten(cls: Any, path: str, arrays: Mapping[str, np.ndarray]) -> Any:
    if is_dataclass(cls):
        return cls(
            **{
                key: _unflatten(hint, f"{path}/{key}", arrays)
                for key, hint in get_type_hints(cls).items()
            }
        )
    if get_origin(cls) is dict:
        return {
            key.removeprefix(f"{path}/"): arrays[key]
            for key in arrays
            if key.startswith(f"{path}/")
        }
    return arrays[path] if cls is np.ndarray else cls(arrays[path].tolist())
