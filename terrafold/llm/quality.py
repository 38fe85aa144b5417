"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is encoded as a sparse vector of hashed words, structural statistics and hashed metadata. Every feature
has a linear weight and a latent factor vector, and a pairwise interaction is the dot product of two such vectors. The
sum over all pairs equals 0.5 * (square of the sum - sum of squares), so scoring is linear in the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, xxhash64

from terrafold.llm import batches
from terrafold.llm.batches import TokenizedTexts
from terrafold.llm.expressions import text_or_empty
from terrafold.llm.networks import Adam, Weights, sigmoid
from terrafold.llm.sampling import SampleLimits, draw_balanced_sample

SAMPLE_LIMITS = SampleLimits(rows=3000, chars=12_000_000)
# SQL expressions used as categorical features. The default is a log2 bucket of the document's declared length.
METADATA_EXPRESSIONS = ("floor(log2(coalesce(n_chars, length(text))))",)
WORD_BITS = 14
METADATA_BITS = 10
NUM_STATISTICS = 12
STATISTIC_BINS = 8
NUM_FEATURES = (
    (1 << WORD_BITS) + (1 << METADATA_BITS) + NUM_STATISTICS * (STATISTIC_BINS + 1)
)
# Word shapes: all caps, contains a symbol, has no letters, contains a digit, at most three characters, ends a sentence.
_WORD_SHAPES = (
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    r"""[^\pL\pN.,;:'"()?!-]|[?!]{2}""",
    r"^\PL+$",
    r"\d",
    "^.{1,3}$",
    "[.?!]$",
)
_BATCH_ROWS = 64


@dataclass(frozen=True)
class SparseRows:
    """A batch of `count` sparse vectors in coordinate (COO) format: the row, feature and value of each entry."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine's weights (`bias`, `linear` and `factors`) and the metadata expressions it uses."""

    weights: Weights
    metadata: tuple[str, ...]

    def score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(
            sigmoid(fm_forward(self.weights, featurise(texts, metadata))[0])
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = METADATA_EXPRESSIONS,
    sample: SampleLimits = SAMPLE_LIMITS,
    rank: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train on a `sample` of the documents whose doc_id has a label of 1 (high quality) or 0 in `labels`.

    If there are no such documents, the model scores every document 0.5.
    """
    training_set = draw_balanced_sample(
        documents,
        labels.where("label IN (0, 1)"),
        sample,
        _hash_metadata(metadata).alias("metadata"),
    )
    weights = {
        "bias": np.zeros(1),
        "linear": np.zeros(NUM_FEATURES),
        "factors": np.zeros((rank, NUM_FEATURES)),
    }
    if not training_set.rows:
        return QualityModel(weights, tuple(metadata))

    rng = np.random.default_rng(seed)
    texts = training_set.texts
    train_labels = training_set.labels
    metadata_hashes = pa.array(
        [row.metadata for row in training_set.rows], pa.list_(pa.int64())
    )
    batch_indices = np.array_split(
        rng.permutation(len(train_labels)), math.ceil(len(train_labels) / _BATCH_ROWS)
    )
    minibatches = [
        (featurise(texts.take(idx), metadata_hashes.take(idx)), train_labels[idx])
        for idx in batch_indices
    ]
    weights["factors"] += rng.normal(scale=0.02, size=(rank, NUM_FEATURES))
    optimiser = Adam(weights, rate=0.03, steps=steps, decay=0.1)
    for step in range(steps):
        vectors, targets = minibatches[step % len(minibatches)]
        logits, backward = fm_forward(weights, vectors)
        optimiser.step(backward((sigmoid(logits) - targets) / len(targets)))

    # The sample is class-balanced, so correct the bias to restore the class prior of all labelled documents.
    downsampling_factors = [
        (training_set.class_sizes.get(label, 0) + 1)
        / (np.count_nonzero(train_labels == label) + 1)
        for label in (0, 1)
    ]
    weights["bias"] += math.log(downsampling_factors[1] / downsampling_factors[0])
    return QualityModel(weights, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's doc_id and score, the probability that the document is high quality.

    Null text is treated as empty and scored from its metadata and all-zero statistics. Null metadata is a separate
    category. Long texts are not truncated. Rows are scored independently: duplicates and rows with a null doc_id
    are preserved, and empty input gives empty output.
    """
    score = batches.apply_text_udf(
        documents.sparkSession,
        model.score,
        "double",
        text_or_empty(),
        _hash_metadata(model.metadata),
    )
    return documents.select("doc_id", score.alias("score"))


def fm_forward(
    weights: Weights, vectors: SparseRows
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return each vector's logit and a backward function that maps logit gradients to weight gradients."""
    rows = vectors.rows
    features = vectors.features
    values = vectors.values

    def sum_by_row(terms: np.ndarray) -> np.ndarray:
        return np.bincount(rows, terms, vectors.count)

    def sum_by_feature(terms: np.ndarray) -> np.ndarray:
        return np.bincount(features, terms, len(weights["linear"]))

    scaled_factors = weights["factors"].take(features, axis=1) * values
    factor_sums = np.array([sum_by_row(factor) for factor in scaled_factors])
    interactions = 0.5 * (
        (factor_sums**2).sum(axis=0) - sum_by_row((scaled_factors**2).sum(axis=0))
    )

    def backward(d_logits: np.ndarray) -> Weights:
        entry_grads = d_logits[rows] * values
        d_factors = np.array(
            [
                sum_by_feature(other_sums * entry_grads)
                for other_sums in factor_sums.take(rows, axis=1) - scaled_factors
            ]
        )
        return {
            "bias": d_logits.sum(keepdims=True),
            "linear": sum_by_feature(entry_grads),
            "factors": d_factors,
        }

    return (
        weights["bias"]
        + sum_by_row(weights["linear"][features] * values)
        + interactions,
        backward,
    )


def featurise(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature vectors from hashed term frequencies, hashed metadata, and each statistic's value and bin."""
    words = TokenizedTexts.of(texts)
    word_rows, word_buckets, counts = words.tally(
        batches.buckets(batches.string_hashes(words.vocabulary), WORD_BITS)
    )
    metadata_rows = np.repeat(np.arange(len(texts)), pc.list_value_length(metadata))
    metadata_features = (1 << WORD_BITS) + batches.buckets(
        metadata.flatten().to_numpy().view(np.uint64), METADATA_BITS
    )

    stats = structure_statistics(texts, words)
    stat_rows, stat_indices = np.indices(stats.shape).reshape(2, -1)
    stat_offsets = NUM_FEATURES - (stat_indices + 1) * (STATISTIC_BINS + 1)
    bins = np.minimum(
        np.sqrt(stats.ravel()) * STATISTIC_BINS, STATISTIC_BINS - 1
    ).astype(int)
    return SparseRows(
        len(texts),
        np.concatenate([word_rows, metadata_rows, stat_rows, stat_rows]),
        np.concatenate(
            [word_buckets, metadata_features, stat_offsets + 1 + bins, stat_offsets]
        ),
        np.concatenate(
            [
                counts / words.counts[word_rows],
                np.ones(len(metadata_rows) + len(stat_rows)),
                stats.ravel(),
            ]
        ),
    )


def structure_statistics(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute `NUM_STATISTICS` values in [0, 1] for each text, measuring length, word shapes and repetition."""

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / words.counts.clip(1)

    def is_repeated_within(window: int) -> np.ndarray:
        keys = words.owners << 32 | words.ids
        is_repeat = np.zeros(len(words.ids), bool)
        for lag in range(1, window + 1):
            is_repeat[lag:] |= keys[lag:] == keys[:-lag]
        return is_repeat

    shape_masks = (
        np.asarray(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in _WORD_SHAPES
    )
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    line_keys = (
        pc.list_parent_indices(lines).to_numpy() << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()
    )
    columns = [
        np.log1p(words.counts) / 10,
        mean_over_words(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]) / 16,
        *(mean_over_words(mask[words.ids]) for mask in shape_masks),
        mean_over_words(is_repeated_within(1)),
        mean_over_words(is_repeated_within(16)),
        (line_counts - 1) / words.counts.clip(1),
        1 - np.bincount(np.unique(line_keys) >> 32, minlength=len(texts)) / line_counts,
    ]
    return np.column_stack(columns).clip(0, 1)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    return array(
        *(xxhash64(lit(expression), expr(expression)) for expression in metadata)
    ).cast("array<long>")
