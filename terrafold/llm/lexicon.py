"""The vocabulary of words and character n-grams that a network embeds, scored by association with a label.

Only a few of a document's hundreds of words determine its label. A network trained from scratch would overfit to
each training document's rare words before finding those few, so it is initialised from count-based evidence scores.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrafold.llm import batches
from terrafold.llm.batches import TokenizedTexts

NGRAM_ORDERS = (3, 4, 5, 6)
SLOT_BITS = 16
UNKNOWN_SLOT = 1 << SLOT_BITS
MIN_OCCURRENCES = 4
# The evidence score measures confidence that a feature's odds ratio of label 1 to label 0 exceeds this threshold.
MIN_ODDS_RATIO = 4.0
_SLICE_WORDS = 16384


@dataclass(frozen=True)
class FeatureTable:
    """A hash table with one feature per slot, so an unknown feature is never mistaken for a known one."""

    keys: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, label_counts: np.ndarray, positive_rate: float
    ) -> FeatureTable:
        """Build a table from distinct features and their counts for labels 0 and 1. Collisions keep the top scorer."""
        is_frequent = label_counts.sum(axis=0) >= MIN_OCCURRENCES
        hashes = hashes[is_frequent]
        label_counts = label_counts[:, is_frequent]
        scores = _log_likelihood_ratio(label_counts, positive_rate)
        order = np.lexsort((-label_counts.sum(axis=0), -scores))
        slots, first_indices = np.unique(
            batches.buckets(hashes[order], SLOT_BITS), return_index=True
        )
        table = cls(
            np.zeros(UNKNOWN_SLOT, np.uint64), np.zeros(UNKNOWN_SLOT + 1, np.float32)
        )
        table.keys[slots], table.evidence[slots] = (
            hashes[order[first_indices]],
            scores[order[first_indices]],
        )
        return table

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each feature's slot, or `UNKNOWN_SLOT` if it is not in the table."""
        slots = batches.buckets(hashes, SLOT_BITS)
        return np.where(self.keys.take(slots) == hashes, slots, UNKNOWN_SLOT)


@dataclass(frozen=True)
class EncodedWords:
    """Words encoded as slots: one per word, and one per n-gram order and character. `starts` holds word offsets."""

    words: np.ndarray
    ngrams: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Feature tables for whole words and character n-grams."""

    words: FeatureTable
    ngrams: FeatureTable

    @classmethod
    def count(cls, tokens: TokenizedTexts, labels: np.ndarray) -> Lexicon:
        """Build a lexicon from each word's document frequency per label; an n-gram sums the counts of its words.

        In a second pass, a positive text only counts towards words that score close to its top-scoring word.
        This removes words that merely co-occur with the predictive ones, as happens in duplicated texts.
        """
        text_indices, word_ids, _ = tokens.tally(np.arange(len(tokens.vocabulary)))
        is_positive = labels[text_indices] == 1
        positive_rate = (np.count_nonzero(is_positive) + 1) / (len(is_positive) + 2)

        def build_lexicon(positive_mask: np.ndarray) -> Lexicon:
            counts = [
                np.bincount(word_ids[mask], minlength=len(tokens.vocabulary))
                for mask in (~is_positive, positive_mask)
            ]
            feature_counts = _count_features(tokens.vocabulary, np.array(counts))
            return cls(
                *(
                    FeatureTable.of(hashes, label_counts, positive_rate)
                    for hashes, label_counts in feature_counts
                )
            )

        scores = build_lexicon(is_positive).evidence(tokens.vocabulary)[word_ids]
        max_scores = np.zeros(len(labels), np.float32)
        np.maximum.at(max_scores, text_indices, scores)
        return build_lexicon(is_positive & (scores >= 0.3 * max_scores[text_indices]))

    def spell(self, vocabulary: pa.Array) -> EncodedWords:
        """Encode words and their n-grams as feature table slots."""
        word_hashes, ngram_hashes, lengths = _hash_features(vocabulary)
        return EncodedWords(
            self.words.slots(word_hashes),
            self.ngrams.slots(ngram_hashes),
            np.cumsum(lengths) - lengths,
        )

    def evidence(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the maximum evidence score over each word and its n-grams."""
        max_scores = np.empty(len(vocabulary), np.float32)
        for chunk in chunk_vocabulary(vocabulary):
            encoded = self.spell(vocabulary[chunk])
            ngram_scores = np.maximum.reduceat(
                self.ngrams.evidence[encoded.ngrams].max(axis=0), encoded.starts
            )
            max_scores[chunk] = np.maximum(
                self.words.evidence[encoded.words], ngram_scores
            )
        return max_scores


def chunk_vocabulary(vocabulary: pa.Array) -> list[slice]:
    """Return slices that split a vocabulary into chunks whose n-grams take a few megabytes each."""
    return [
        slice(start, start + _SLICE_WORDS)
        for start in range(0, len(vocabulary), _SLICE_WORDS)
    ]


def _hash_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    trimmed = pc.ascii_trim(vocabulary, string.punctuation)
    delimited = pc.binary_join_element_wise(
        "<", trimmed.cast(pa.string()), ">", ""
    ).to_numpy(zero_copy_only=False)
    return batches.string_hashes(trimmed), *batches.ngram_hashes(
        delimited, NGRAM_ORDERS
    )


def _count_features(
    vocabulary: pa.Array, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct hashes and their counts summed over the vocabulary, for words and then for n-grams."""

    def sum_by_hash(
        hashes: np.ndarray, label_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(hashes).dictionary_encode()
        return encoded.dictionary.to_numpy(), np.array(
            [np.bincount(encoded.indices, row) for row in label_counts]
        )

    empty = (np.empty(0, np.uint64), np.empty((2, 0)))
    by_word, by_ngram = [empty], [empty]
    for chunk in chunk_vocabulary(vocabulary):
        word_hashes, ngram_hashes, lengths = _hash_features(vocabulary[chunk])
        by_word.append((word_hashes, counts[:, chunk]))
        by_ngram.append(
            sum_by_hash(
                ngram_hashes.ravel(),
                np.tile(counts[:, chunk].repeat(lengths, axis=1), len(NGRAM_ORDERS)),
            )
        )
    return [
        sum_by_hash(*map(np.hstack, zip(*partial_counts)))
        for partial_counts in (by_word, by_ngram)
    ]


def _log_likelihood_ratio(label_counts: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return the one-sided log-likelihood ratio of each feature's positive rate against that of `MIN_ODDS_RATIO`."""
    positive_weight = MIN_ODDS_RATIO * positive_rate
    expected = np.array([[1 - positive_rate], [positive_weight]]) / (
        1 - positive_rate + positive_weight
    )
    observed = label_counts / label_counts.sum(axis=0)
    ratio = (label_counts * np.log(observed.clip(1e-12) / expected)).sum(axis=0)
    return np.where(observed[1] > expected[1], ratio, 0)
