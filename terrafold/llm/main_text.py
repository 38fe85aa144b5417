"""Extract the main text of web pages with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A page is modelled as a sequence of text blocks. A dense layer projects each block's tag path, layout and hashed
word features, and a bidirectional LSTM runs over the sequence, so every block is classified with full-page context.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from terrafold.llm import batches, html_blocks, networks
from terrafold.llm.expressions import text_or_empty
from terrafold.llm.html_blocks import (
    BOILERPLATE_MASK,
    CONTENT_MASK,
    Block,
    featurise_blocks,
    split_blocks,
)
from terrafold.llm.networks import Weights
from terrafold.llm.page_layouts import generate_synthetic_page
from terrafold.llm.sampling import SampleLimits, draw_balanced_sample

SAMPLE_LIMITS = SampleLimits(rows=200, chars=4_000_000)
PROJECTION_SIZE = 48
HIDDEN_SIZE = 16
# The cost of dropping a main text block (false negative) relative to keeping a boilerplate block (false positive).
LOSS_WEIGHT = 2
# The fraction of training pages whose LSTM output is masked, so the model cannot rely on neighbouring blocks alone.
CONTEXT_DROPOUT = 0.3
_TRAINING_BATCH_BLOCKS = 700
_SCORING_BATCH_BLOCKS = 4000
_MAX_EXAMPLE_BLOCKS = 200
_MAX_SYNTHETIC_SOURCE_WORDS = 50_000

LabelledPage = tuple[Sequence[Block], Sequence[float]]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network that classifies blocks as main text or boilerplate."""

    weights: Weights

    @classmethod
    def fit(
        cls, pages: Sequence[LabelledPage], steps: int, seed: int = 0
    ) -> BlockLabeller:
        """Train on pages whose blocks are labelled 1 for main text, 0 for boilerplate or NaN for unknown."""
        rng = np.random.default_rng(seed)
        features = featurise_blocks([blocks for blocks, _ in pages])
        labels = np.concatenate(
            [page_labels for _, page_labels in pages], dtype=np.float32
        )
        # Split very long pages into chunks to bound the cost of a training step.
        chunk_size = _MAX_EXAMPLE_BLOCKS
        sizes = [
            min(chunk_size, len(blocks) - start)
            for blocks, _ in pages
            for start in range(0, len(blocks), chunk_size)
        ]
        training_batches = _padded_batches(np.array(sizes), _TRAINING_BATCH_BLOCKS)

        weights = networks.recurrent_weights(rng, 4, PROJECTION_SIZE, HIDDEN_SIZE) | {
            "condense": networks.random_weights(
                rng, html_blocks.NUM_FEATURES, PROJECTION_SIZE
            ),
            "condense_bias": np.zeros(PROJECTION_SIZE, np.float32),
            "judge": networks.random_weights(rng, PROJECTION_SIZE + 2 * HIDDEN_SIZE),
            "judge_bias": np.zeros(1, np.float32),
        }
        optimiser = networks.Adam(weights, rate=0.01, steps=steps, decay=0.1)
        for batch_index in rng.permutation(steps) % len(training_batches):
            indices, lengths, valid_mask = training_batches[batch_index]
            context_mask = rng.random((len(lengths), 1)) >= CONTEXT_DROPOUT
            logits, backward = compute_block_logits(
                weights, features[indices], lengths, learning=True, heard=context_mask
            )
            errors = (
                np.nan_to_num(networks.sigmoid(logits) - labels[indices]) * valid_mask
            )
            errors[errors < 0] *= LOSS_WEIGHT
            optimiser.step(backward(errors / _TRAINING_BATCH_BLOCKS))
        return cls(weights)

    def is_main(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """Predict whether each block in `pages` is main text."""
        features = featurise_blocks(pages)
        predictions = np.zeros(len(features), bool)
        for indices, lengths, valid_mask in _padded_batches(
            np.array(list(map(len, pages))), _SCORING_BATCH_BLOCKS
        ):
            predictions[indices[valid_mask]] = (
                compute_block_logits(self.weights, features[indices], lengths)[0][
                    valid_mask
                ]
                > 0
            )
        return predictions

    def extract(self, html_pages: pa.Array) -> pa.Array:
        """Return the main text of each page."""
        pages = [split_blocks(html) for html in html_pages.to_pylist()]
        predictions = iter(self.is_main(pages).tolist())
        return pa.array(
            [
                " ".join(block.text for block in page if next(predictions))
                for page in pages
            ],
            pa.string(),
        )


def fit_block_labeller(
    pages: DataFrame,
    sample: SampleLimits = SAMPLE_LIMITS,
    layouts: int = 4000,
    steps: int = 1500,
    seed: int = 0,
) -> BlockLabeller:
    """Train on a `sample` of pages weakly labelled by markup, plus `layouts` synthetic pages built from their words."""
    documents = pages.select(col("page_id").alias("doc_id"), col("html").alias("text"))
    training_sample = draw_balanced_sample(
        documents, documents.select("doc_id", lit(0).alias("label")), sample
    )
    real_pages = [split_blocks(row.text) for row in training_sample.rows]
    words = [
        word for page in real_pages for block in page for word in block.text.split()
    ][:_MAX_SYNTHETIC_SOURCE_WORDS]
    words, rng = [
        word for word in words if len(word) <= batches.MAX_WORD_CHARS
    ], random.Random(seed)
    synthetic_pages = [generate_synthetic_page(words, rng) for _ in range(layouts)]
    return BlockLabeller.fit(
        [*synthetic_pages, *((page, _labels_from_markup(page)) for page in real_pages)],
        steps,
        seed,
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return page_id, url, the main `text` of the html and `n_chars` (its length in code points) for each row.

    The text is the main blocks in page order, joined by single spaces; it is empty if the html is null, empty or
    all boilerplate. Long pages are not truncated. Rows are processed independently, so duplicates and rows with a
    null page_id or url are preserved. Empty input produces empty output.
    """
    text = batches.apply_text_udf(
        pages.sparkSession, labeller.extract, "string", text_or_empty("html")
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def compute_block_logits(
    weights: Weights,
    features: np.ndarray,
    lengths: np.ndarray,
    learning: bool = False,
    heard: np.ndarray | bool = True,
) -> tuple:
    """Return block logits indexed by (step, page), and a function that maps their gradients to weight gradients.

    `heard` is the context dropout mask: LSTM states are zeroed where it is false.
    """
    projected = np.maximum(features @ weights["condense"] + weights["condense_bias"], 0)
    states, lstm_backward = networks.bidirectional(
        networks.lstm_cell, weights, projected, lengths, learning
    )
    classifier_inputs = np.concatenate([projected, states * heard], axis=-1)

    def backward(d_logits: np.ndarray) -> Weights:
        d_skip, d_states = np.split(
            d_logits[..., None] * weights["judge"], [projected.shape[-1]], axis=-1
        )
        gradients, d_inputs = lstm_backward(d_states * heard)
        d_projected = (d_skip + d_inputs) * (projected > 0)
        return gradients | {
            "condense": (features.mT @ d_projected).sum(axis=0),
            "condense_bias": d_projected.sum(axis=(0, 1)),
            "judge": (classifier_inputs * d_logits[..., None]).sum(axis=(0, 1)),
            "judge_bias": d_logits.sum().reshape(1),
        }

    return classifier_inputs @ weights["judge"] + weights["judge_bias"], backward


def _labels_from_markup(page: Sequence[Block]) -> np.ndarray:
    """Derive weak labels: 1 for non-boilerplate in the headline's article, 0 for boilerplate outside content, else NaN.

    Other articles may be teasers, and blocks with a boilerplate phrase may be unmarked boilerplate, so neither is
    labelled 1. A page with no positive labels is left unlabelled because its markup is unreliable.
    """
    heading = html_blocks.find_headline(page)
    article = heading and heading.article
    paths = np.array([block.element.path for block in page], dtype=np.int64)
    in_article = np.array(
        [article is not None and block.element.article is article for block in page],
        bool,
    )
    has_phrase = html_blocks.match_boilerplate_phrases(
        pa.array([block.text for block in page], pa.large_string())
    ).any(axis=1)
    is_main = in_article & (paths & BOILERPLATE_MASK == 0) & ~has_phrase
    is_boilerplate = (
        (paths & BOILERPLATE_MASK != 0) & (paths & CONTENT_MASK == 0) & is_main.any()
    )
    return np.select([is_main, is_boilerplate], [1.0, 0.0], math.nan)


def _padded_batches(
    sizes: np.ndarray, blocks_per_batch: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket concatenated sequences by length into padded batches of about `blocks_per_batch` blocks.

    Return each batch's block indices by (step, sequence), its sequence lengths and a mask of non-padding positions.
    """
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    result = []
    while len(order):
        sequence_ids, order = np.split(
            order, [max(blocks_per_batch // sizes[order[0]], 1)]
        )
        steps = np.arange(sizes[sequence_ids[0]])[:, None]
        lengths = sizes[sequence_ids]
        result.append(
            (
                starts[sequence_ids] + np.minimum(steps, lengths - 1),
                lengths,
                steps < lengths,
            )
        )
    return result
