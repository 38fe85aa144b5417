"""Test histograms, quantiles and running totals."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from terrafold.operators import distribution, ranks
from terrafold.operators.tiles import with_level
from tests.support import Raster, assert_same_rows, frame


def assert_valid_histogram(
    data: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> None:
    distinct, exact_counts = np.unique(data, return_counts=True)
    if len(distinct) <= 20:
        assert (list(values), list(counts)) == (list(distinct), list(exact_counts))
        return
    assert (
        len(values) == 20
        and (np.diff(values) > 0).all()
        and counts.min() > 0
        and counts.sum() == len(data)
    )
    assert data[0] <= values[0] and values[-1] <= data[-1]
    assert np.average(values, weights=counts) == pytest.approx(
        data.mean(), abs=1e-6 * data.std()
    )
    midpoint_ranks = (np.cumsum(counts) - counts / 2) / len(data)
    assert (
        np.searchsorted(data, values, "left") / len(data) - 0.06 <= midpoint_ranks
    ).all()
    assert (
        np.searchsorted(data, values, "right") / len(data) + 0.06 >= midpoint_ranks
    ).all()


@pytest.mark.parametrize("rare_values", [19, 20, 5000])
def test_dominant_value_keeps_its_own_bucket(spark, rare_values):
    cells = np.full(256 * 512, 0.3)
    cells[:: len(cells) // rare_values][:rare_values] = np.random.default_rng(
        0
    ).standard_cauchy(rare_values)
    tiles_df = with_level(Raster.of(cells.reshape(256, 512)).frame(spark), "sea", 18)
    assert_valid_histogram(
        np.sort(cells),
        *np.transpose(
            distribution.compute_adaptive_histogram(tiles_df).first().buckets
        ),
    )


@pytest.mark.parametrize("max_sorted_rows", [10_000, 8])
def test_quantiles_are_exact_regardless_of_skew(spark, max_sorted_rows):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(0, 1, 500),
        "outliers": np.r_[1 + rng.random(300) * 1e-9, -1.7e308, 1.7e308],
        "tied": rng.integers(0, 2, 200) * 1.0,
        "single": np.array([-0.0]),
    }
    rows = [
        (name, value, 1 + n % 3)
        for name, values in groups.items()
        for n, value in enumerate(values)
    ]
    expected = []
    for name, values in groups.items():
        data = np.sort(np.repeat(values, 1 + np.arange(len(values)) % 3))
        quantiles = {step: data[-(-step * len(data) // 7) - 1] for step in range(1, 8)}
        expected += [
            (name, step, value, (data <= value).sum(), len(data))
            for step, value in quantiles.items()
        ]
    values = frame(spark, rows, "name string, value double, weight long")
    assert_same_rows(
        ranks.compute_quantiles(
            values, ["name"], range(1, 8), 7, max_sorted_rows=max_sorted_rows
        ),
        expected,
        0,
        0,
    )


def test_running_totals_span_range_partitions(spark):
    actual = ranks.with_running_totals(
        spark.range(1000), [desc("id")], {"place": lit(1), "sum": col("id")}
    )
    ids = np.arange(1000)[::-1]
    assert_same_rows(
        actual,
        pd.DataFrame({"id": ids, "place": np.arange(1, 1001), "sum": np.cumsum(ids)}),
    )
