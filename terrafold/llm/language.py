"""Identify languages with a string kernel (Ionescu, Popescu and Cahill, 2016).

The kernel counts the distinct character n-grams of length one to four shared by two passages, and is normalised
so that a passage's kernel with itself is 1. The Nyström method approximates its feature space from a few
landmark passages, and a one-vs-rest ridge regression is fitted in that space for each language.

Presence features saturate on long texts, where one foreign line weighs as much as a thousand native ones. Texts
are therefore split into passages, and a text's decision score is the mean over all of its passages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from terrafold.llm import batches
from terrafold.llm.expressions import text_or_empty
from terrafold.llm.sampling import SampleLimits, draw_balanced_sample

UNDETERMINED = "und"
SAMPLE_LIMITS = SampleLimits(rows=1600, chars=6_000_000)
NGRAM_ORDERS = (1, 2, 3, 4)
NGRAM_BITS = 15
PASSAGE_CHARS = 2048
_BATCH_PASSAGES = 32


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, per-language weights of the hashed n-grams, and the scale from decision scores to logits.

    Given passage presence vectors P, landmark presence vectors L and dual weights A, the decision scores are the
    kernel P L' times A. `weights` is L' A, so a batch needs one narrow matrix product for any number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    sharpness: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        text_indices, passages = split_passages(texts.to_pylist())
        scores = np.zeros((len(texts), len(self.languages)))
        for batch_slice, vectors in _presence_batches(passages):
            np.add.at(scores, text_indices[batch_slice], vectors @ self.weights)
        probs = _softmax(
            self.sharpness
            * scores
            / np.bincount(text_indices, minlength=len(texts)).clip(1)[:, None]
        )
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    sample: SampleLimits = SAMPLE_LIMITS,
    landmarks: int = 256,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Train on a `sample` of the documents that have both text and lang. Return an empty model if there are none."""
    training_sample = draw_balanced_sample(
        documents, documents.select("doc_id", col("lang").alias("label")), sample
    )
    if not training_sample.rows:
        return LanguageModel((), np.zeros((1 << NGRAM_BITS, 0), np.float32), 1.0)
    rng = np.random.default_rng(seed)
    languages, classes = np.unique(training_sample.labels, return_inverse=True)
    texts = [row.text for row in training_sample.rows]
    # Augment the data with a short excerpt of each text so the model also handles inputs of only a few words.
    text_indices, passages = split_passages(
        [*texts, *(_random_excerpt(text, rng) for text in texts)]
    )
    classes = np.tile(classes, 2)[text_indices]

    landmark_indices = np.argsort(
        rng.random(len(classes)) * np.bincount(classes)[classes]
    )[:landmarks]
    landmark_vectors = ngram_presence_vectors(
        [passages[index] for index in landmark_indices]
    )
    kernel = np.vstack(
        [vectors @ landmark_vectors.T for _, vectors in _presence_batches(passages)]
    ).astype(float)
    dual_weights = nystrom_ridge(
        kernel, kernel[landmark_indices], np.eye(len(languages))[classes], ridge
    )
    weights = landmark_vectors.T @ dual_weights.astype(np.float32)
    return LanguageModel(
        tuple(languages.tolist()),
        weights,
        _fit_logit_scale(kernel @ dual_weights, classes),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (the predicted probability) for each row.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model is empty. Long texts
    are not truncated. Ties are broken alphabetically. Rows are processed independently, so duplicates and rows
    with a null doc_id are preserved. Empty input produces empty output.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with at least `min_score`, preserving all columns.

    An empty model cannot make predictions, so it only drops texts that contain no letters.
    """
    if not model.languages:
        return documents.where(_has_letter())
    scored_df = documents.select(
        struct("*").alias("row"), _predict_language(documents, model).alias("found")
    )
    is_allowed = col("found.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return scored_df.where(is_allowed & (col("found.score") >= min_score)).select(
        "row.*"
    )


def split_passages(texts: Sequence[str]) -> tuple[np.ndarray, list[str]]:
    """Split each text evenly into passages of at most `PASSAGE_CHARS`. Return source text indices and passages."""
    text_indices, passages = [], []
    for index, text in enumerate(texts):
        num_passages = -(-len(text) // PASSAGE_CHARS)
        text_indices += [index] * num_passages
        passages += [
            text[len(text) * n // num_passages : len(text) * (n + 1) // num_passages]
            for n in range(num_passages)
        ]
    return np.array(text_indices, dtype=np.int64), passages


def ngram_presence_vectors(passages: Sequence[str]) -> np.ndarray:
    """Return an L2-normalised presence vector of hashed n-grams per passage. Their dot products give the kernel."""
    hashes, lengths = batches.ngram_hashes(
        [f" {passage}" for passage in passages], NGRAM_ORDERS, _build_lowercase_table()
    )
    present = np.zeros((len(passages), 1 << NGRAM_BITS), bool)
    row_starts = np.repeat(np.arange(len(passages)) << NGRAM_BITS, lengths)
    present.ravel()[batches.buckets(hashes, NGRAM_BITS) + row_starts] = True
    norms = np.sqrt([np.count_nonzero(row) for row in present], dtype=np.float32)
    return present * (1 / norms)[:, None]


def nystrom_ridge(
    cross_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit a kernel ridge regression to each column of `targets` and return the landmarks' dual weights."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = cross_kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    prediction = batches.apply_text_udf(
        documents.sparkSession,
        model.predict,
        "lang_pred string, score double",
        text_or_empty(),
    )
    return when(_has_letter(), prediction).otherwise(undetermined)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _presence_batches(passages: Sequence[str]) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(passages), _BATCH_PASSAGES):
        batch_slice = slice(start, start + _BATCH_PASSAGES)
        yield batch_slice, ngram_presence_vectors(passages[batch_slice])


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map letters and marks to lowercase and other code points to a space. All above U+FFFF share one code."""
    characters = map(chr, range(0xFFFF))
    lowercased = [
        ord(char.lower()[0] if unicodedata.category(char)[0] in "LM" else " ")
        for char in characters
    ]
    return np.array([*lowercased, 0xFFFF], np.uint64)


def _random_excerpt(text: str, rng: np.random.Generator) -> str:
    length = int(2 ** rng.uniform(4, 8))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _fit_logit_scale(scores: np.ndarray, classes: np.ndarray) -> float:
    """Grid-search the softmax scale (inverse temperature) that maximises the likelihood of the true classes."""
    scales = np.geomspace(2, 32, 17)
    rows = np.arange(len(classes))
    return float(
        max(
            scales,
            key=lambda scale: np.log(
                _softmax(scale * scores)[rows, classes] + 1e-9
            ).sum(),
        )
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
