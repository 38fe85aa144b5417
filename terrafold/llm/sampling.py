"""Size-limited, deterministic samples of labelled documents for training the classifiers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from terrafold.session import materialize

MAX_CLASSES = 256


@dataclass(frozen=True)
class SampleLimits:
    """Sample size limits: at most `rows` untruncated texts, `chars` characters in total, and a tenth of that per text."""

    rows: int
    chars: int


@dataclass(frozen=True)
class Sample:
    """Sampled rows with `text` and `label`, and the number of labelled documents per class before sampling."""

    rows: list[Row]
    class_sizes: dict

    @property
    def texts(self) -> pa.Array:
        """The texts as an Arrow array."""
        return pa.array([row.text for row in self.rows], pa.string())

    @property
    def labels(self) -> np.ndarray:
        """The labels as a numpy array."""
        return np.array([row.label for row in self.rows])


def draw_balanced_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    *extra_columns: Column,
) -> Sample:
    """Sample documents by a hash of doc_id, balancing the classes as far as the minority classes allow.

    `labels` has doc_id and label. Null labels, null or empty texts, and all but the `MAX_CLASSES` largest classes
    are excluded. Only ids are ranked; the texts are fetched with a broadcast join on at most `limits.rows` ids.
    """
    valid_labels_df = labels.select("doc_id", "label").dropna()
    class_sizes = dict(
        valid_labels_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(MAX_CLASSES)
    )
    if not class_sizes:
        return Sample([], {})

    class_size = create_map(
        *(lit(item) for pair in class_sizes.items() for item in pair)
    )[col("label")]
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * class_size
    ranked_df = valid_labels_df.withColumn("rank", rank).where(
        col("rank") < _class_quota(class_sizes.values(), limits.rows)
    )
    sampled_ids_df = ranked_df.distinct().orderBy("rank", "label").limit(limits.rows)
    joined_df = documents.select("doc_id", "text", *extra_columns).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    sample_df = (
        materialize(joined_df)
        .where(length("text").between(1, limits.chars // 10))
        .orderBy("rank", "label", "text")
    )

    text_lengths = sample_df.select("rank", length("text").alias("chars")).take(
        limits.rows
    )
    num_rows = int(
        np.searchsorted(
            np.cumsum([row.chars for row in text_lengths]), limits.chars, side="right"
        )
    )
    rows = (
        sample_df.where(col("rank") <= text_lengths[num_rows - 1].rank).take(num_rows)
        if num_rows
        else []
    )
    return Sample(rows, class_sizes)


def _class_quota(class_sizes: Collection[int], total_rows: int) -> float:
    """Return the per-class row cap at which the capped class sizes sum to `total_rows`."""
    sorted_sizes = np.sort(list(class_sizes))
    return float(
        np.max(
            (total_rows - (np.cumsum(sorted_sizes) - sorted_sizes))
            / np.arange(len(sorted_sizes), 0, -1)
        )
    )
