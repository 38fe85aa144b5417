"""The ground filter and trained models, evaluated on held-out labels."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terrafold.operators import ground
from terrafold.operators.learning import (
    classify_points,
    with_point_features,
    point_label,
    train_point_classifier,
)
from terrafold.queries import learning, points
from tests.support import NORTH, WEST, frame, to_pandas


def test_ground_filter_keeps_dike_and_rejects_roof_and_low_outlier(spark):
    east, south = np.random.default_rng(0).uniform(0, 120, (2, 8000))
    is_roof = (abs(east - 90) < 8) & (abs(south - 60) < 10)
    z = np.clip((14 - abs(east - 30)) / 3, 0, 4) + 6 * is_roof
    z[0] -= 9
    rows = zip(range(8000), WEST + east, NORTH - south, z, [1] * 8000, [1] * 8000)
    points_df = frame(
        spark,
        rows,
        "point_id long, x double, y double, z double, return_number int, return_count int",
    )
    is_ground = (
        to_pandas(ground.classify_ground(points_df))
        .sort_values("point_id")
        .is_ground.to_numpy()
    )
    assert not is_ground[0] and not is_ground[is_roof].any()
    assert (
        is_ground[~is_roof].mean() > 0.99
        and is_ground[abs(east - 30) < 14].mean() > 0.98
    )


def test_terrain_clusters_are_compact_and_numbered_by_elevation(sample_tables):
    clusters_pdf = sample_tables.run(learning.learn_terrain_clusters)
    dem = sample_tables.layer()
    features = clusters_pdf[["mean_z", "sd_z", "relief_m"]]
    row_offsets, col_offsets = np.divmod(np.arange(256), 16)
    blocks = dem.at(
        16 * clusters_pdf.cell_col.to_numpy()[:, None] + col_offsets,
        16 * clusters_pdf.cell_row.to_numpy()[:, None] + row_offsets,
    )
    assert features.to_numpy().T == pytest.approx(
        np.array([blocks.mean(1), blocks.std(1), np.ptp(blocks, axis=1)])
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.mean_z.is_monotonic_increasing
    )
    assert (
        squared_distances.argmin(axis=1) + 1 == clusters_pdf.cluster_no
    ).mean() > 0.98
    assert (
        squared_distances[
            np.arange(len(clusters_pdf)), clusters_pdf.cluster_no - 1
        ].sum()
        < 0.15 * scaled_features.size
    )
