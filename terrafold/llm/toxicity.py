"""Score toxicity with a bidirectional GRU and attention pooling.

Each word is represented by its embedding concatenated with its max-pooled character n-gram embeddings, so that
out-of-vocabulary spellings still contribute. The GRU runs over overlapping windows of words, and attention pools its
hidden states into one score per window. A document's score is its maximum window score. Labels are document-level, so
training alternates between selecting each document's top-scoring window and training on those windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from terrafold.kernels.arrays import expand_ranges
from terrafold.llm import batches, lexicon, networks
from terrafold.llm.batches import TokenizedTexts
from terrafold.llm.expressions import text_or_empty
from terrafold.llm.lexicon import Lexicon, EncodedWords
from terrafold.llm.networks import Weights, sigmoid
from terrafold.llm.sampling import SampleLimits, draw_balanced_sample

SAMPLE_BOUND = SampleLimits(rows=3000, chars=10_000_000)
WINDOW_WORDS = 32
STRIDE_WORDS = 24
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8
_TRAINING_BATCH_SIZE = 96
_SCORING_BATCH_SIZE = 512
_EMBEDDING_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class TextWindows:
    """Sliding windows covering a batch of texts, each with its text index, start offset in `words`, and length."""

    words: TokenizedTexts
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextWindows:
        """Split texts into windows, shifting each text's last window back to fill it. Texts without words get none."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        max_starts = (words.counts - WINDOW_WORDS).clip(0)
        last_window = np.where(words.counts > 0, -(-max_starts // STRIDE_WORDS), -1)
        text_idx, window_idx = expand_ranges(np.zeros_like(last_window), last_window)
        starts = (np.cumsum(words.counts) - words.counts)[text_idx] + np.minimum(
            window_idx * STRIDE_WORDS, max_starts[text_idx]
        )
        return cls(
            words, text_idx, starts, np.minimum(words.counts, WINDOW_WORDS)[text_idx]
        )

    def word_ids(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows' word IDs, shaped (step, window). Short windows are padded with their last word."""
        steps = np.minimum(
            np.arange(WINDOW_WORDS)[:, None], self.lengths[window_idx] - 1
        )
        return self.words.ids[self.starts[window_idx] + steps]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring window of each text that has windows."""
        order = np.lexsort((-scores, self.owners))
        return order[np.diff(self.owners[order], prepend=-1) > 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its `words` and `ngrams` embedding tables of shape (dimension, slot), and the network weights."""

    known: Lexicon
    vectors: Weights
    weights: Weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        windows = TextWindows.of(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores, windows.owners, sigmoid(self.window_logits(windows).astype(float))
        )
        return pa.array(scores)

    def window_logits(self, windows: TextWindows) -> np.ndarray:
        """Compute the logit of every window. Each distinct word is encoded only once."""
        vocabulary = windows.words.vocabulary
        embeddings = np.empty((len(vocabulary), 2 * EMBEDDING_SIZE), np.float32)
        for batch in lexicon.chunk_vocabulary(vocabulary):
            embeddings[batch] = _embed(
                self.vectors, self.known.spell(vocabulary[batch])
            )[0]
        logits = np.empty(len(windows.owners), np.float32)
        for start in range(0, len(logits), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits[batch] = attention_forward(
                self.weights,
                embeddings.take(windows.word_ids(batch), axis=0),
                windows.lengths[batch],
            )[0]
        return logits


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SAMPLE_BOUND,
    passes: int = 3,
    steps: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a `sample` of the documents whose doc_id appears in `labels` with a label of 1 (toxic) or 0.

    Each of the `passes` reselects the top-scoring windows and runs `steps` gradient updates on them. If the labelled
    sample contains no words, the model scores 0.5 for every text that has words.
    """
    training_set = draw_balanced_sample(
        documents, labels.where("label IN (0, 1)"), sample
    )
    rng = np.random.default_rng(seed)
    windows = TextWindows.of(training_set.texts)
    targets = training_set.labels.astype(np.float32)
    model = _init_model(Lexicon.count(windows.words, targets), rng)
    if not len(windows.owners):
        return model

    optimiser = networks.Adam(model.weights, rate=0.03, steps=passes * steps)
    lexicon_scores = model.known.evidence(windows.words.vocabulary)[
        windows.word_ids(slice(None))
    ].max(axis=0)
    for pass_idx in range(passes):
        top_windows = windows.worst(
            model.window_logits(windows) if pass_idx else lexicon_scores
        )
        for _ in range(steps):
            batch = rng.choice(top_windows, _TRAINING_BATCH_SIZE)
            optimiser.step(
                _train_step(model, windows, batch, targets[windows.owners[batch]])
            )
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id and score, the maximum toxicity probability (0 to 1) over its windows.

    A text that is null or has no words scores 0. Long texts are not truncated. Rows are scored independently:
    duplicates and rows with a null doc_id are preserved, and empty input gives empty output.
    """
    score = batches.apply_text_udf(
        documents.sparkSession, model.score, "double", text_or_empty()
    )
    return documents.select("doc_id", score.alias("score"))


def attention_forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, learning: bool = False
) -> tuple:
    """Return the window logits and a backward function that maps their gradients to weight and input gradients."""
    states, gru_backward = networks.bidirectional(
        networks.gru_cell, weights, inputs, lengths, learning
    )
    attention_scores, step_logits = np.moveaxis(states @ weights["heads"], -1, 0)
    attention_scores = np.where(
        np.arange(len(inputs))[:, None] < lengths, attention_scores, -np.inf
    )
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling the per-step logits is equivalent to applying it to the pooled state.
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_heads = np.stack(
            [d_logits * attention * (step_logits - pooled), d_logits * attention],
            axis=-1,
        )
        gradients, d_inputs = gru_backward(d_heads @ weights["heads"].T)
        gradients |= {
            "heads": (states.mT @ d_heads).sum(axis=0),
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs

    return pooled + weights["bias"], backward


def _init_model(feature_lexicon: Lexicon, rng: np.random.Generator) -> ToxicityModel:
    """Initialise a model with random embeddings, adding the lexicon's count-based evidence to their first dimension."""
    embedding_tables = {}
    for name, table in (
        ("words", feature_lexicon.words),
        ("ngrams", feature_lexicon.ngrams),
    ):
        embedding_tables[name] = rng.normal(
            scale=0.01, size=(EMBEDDING_SIZE, lexicon.UNKNOWN_SLOT + 1)
        ).astype(np.float32)
        embedding_tables[name][0] += 3 * np.tanh(table.evidence / 12)
    weights = networks.recurrent_weights(rng, 3, 2 * EMBEDDING_SIZE, HIDDEN_SIZE)
    weights |= {
        "heads": np.zeros((2 * HIDDEN_SIZE, 2), np.float32),
        "bias": np.zeros(1, np.float32),
    }
    return ToxicityModel(feature_lexicon, embedding_tables, weights)


def _embed(
    embedding_tables: Weights, encoded: EncodedWords
) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
    """Return each word's embedding and a function that scatter-adds embedding updates back into the tables."""
    ngram_embeddings = embedding_tables["ngrams"].take(encoded.ngrams, axis=1)
    pooled = np.maximum.reduceat(ngram_embeddings.max(axis=1), encoded.starts, axis=1)

    def apply_updates(updates: np.ndarray) -> None:
        np.add.at(
            embedding_tables["words"].T, encoded.words, updates[:, :EMBEDDING_SIZE]
        )
        word_idx = np.repeat(
            np.arange(len(encoded.starts)),
            np.diff(encoded.starts, append=encoded.ngrams.shape[1]),
        )
        dimension, ngram_order, position = np.nonzero(
            ngram_embeddings == pooled[:, None, word_idx]
        )
        argmax_idx = (dimension, encoded.ngrams[ngram_order, position])
        np.add.at(
            embedding_tables["ngrams"],
            argmax_idx,
            updates[word_idx[position], EMBEDDING_SIZE + dimension],
        )

    return (
        np.vstack([embedding_tables["words"].take(encoded.words, axis=1), pooled]).T,
        apply_updates,
    )


def _train_step(
    model: ToxicityModel, windows: TextWindows, batch: np.ndarray, targets: np.ndarray
) -> Weights:
    """Update the embeddings with plain SGD, so that rare features barely change, and return the network gradients."""
    unique_ids, inverse_idx = np.unique(windows.word_ids(batch), return_inverse=True)
    embeddings, apply_updates = _embed(
        model.vectors, model.known.spell(windows.words.vocabulary.take(unique_ids))
    )
    logits, backward = attention_forward(
        model.weights, embeddings[inverse_idx], windows.lengths[batch], learning=True
    )
    gradients, d_inputs = backward((sigmoid(logits) - targets) / len(batch))
    d_embeddings = np.zeros_like(embeddings)
    np.add.at(d_embeddings, inverse_idx, d_inputs)
    apply_updates(-_EMBEDDING_LEARNING_RATE * d_embeddings)
    return gradients
