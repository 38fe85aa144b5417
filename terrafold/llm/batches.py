"""Run numpy models over batches of text, and convert text into numeric features for them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from terrafold.session import ship_package

CHUNK_BYTES = 1 << 20
MAX_WORD_CHARS = 48
_ROW_BYTES = 256
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply `func` as an Arrow UDF, passing it about one megabyte of `text` per call.

    `text` must not be null. `func` is serialized to the executors with everything it references, such as a model.
    """
    ship_package(spark)

    def run(*columns):
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_texts(columns[0])
            ]
        )

    # Spark would re-evaluate a deterministic UDF for each filter or field that reads its result.
    return arrow_udf(run, return_type).asNondeterministic()(
        make_valid_utf8(text), *extra_columns
    )


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Return slices of about `CHUNK_BYTES` each. Only the last text in a slice can take it over the limit."""
    return split_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, CHUNK_BYTES
    ) or [slice(0, 0)]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened tokens of a batch: `ids` index into `vocabulary`, and `owners` holds each token's text index."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on whitespace, splitting long tokens every `MAX_WORD_CHARS` characters."""
        tokens = pc.ascii_split_whitespace(texts)
        if (pc.max(pc.binary_length(tokens.flatten())).as_py() or 0) > MAX_WORD_CHARS:
            spaced = pc.replace_substring_regex(
                texts, rf"[^ \t-\r]{{{MAX_WORD_CHARS}}}", r"\0 "
            )
            tokens = pc.ascii_split_whitespace(spaced)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(tokens).to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        ids = ids[non_empty]
        text_indices = text_indices[non_empty]
        return cls(
            encoded.dictionary,
            ids,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def tally(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, code) pairs and counts, given a code below 2^32 per vocabulary entry."""
        pairs, counts = np.unique(
            self.owners << 32 | codes[self.ids], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index using its leading `bits` bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def ngram_hashes(
    strings: Sequence[str], orders: Sequence[int], char_map: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each character position, with one row per order, and the string lengths.

    N-grams that extend past the end of a string are zero-padded. `char_map` optionally normalizes code points.
    """
    max_order = max(orders)
    padding = "\0" * max_order
    codes = np.frombuffer(
        (padding.join(strings) + padding).encode("utf-32-le"), np.uint32
    )
    codes = (
        codes.astype(np.uint64)
        if char_map is None
        else char_map.take(codes, mode="clip")
    )
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    run_lengths = np.column_stack([lengths, np.full_like(lengths, max_order)]).ravel()
    size = len(codes) - max_order
    is_text = np.repeat(np.tile([True, False], len(strings)), run_lengths)[:size]

    hashes = np.empty((len(orders), lengths.sum()), np.uint64)
    state = np.full(size, _GOLDEN_RATIO)
    for order in range(1, max_order + 1):
        state ^= codes[order - 1 : order - 1 + size]
        state *= _GOLDEN_RATIO
        if order in orders:
            hashes[orders.index(order)] = state[is_text]
    return hashes, lengths
