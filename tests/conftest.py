"""Shared pytest fixtures, including the Spark session and the datasets used by query tests."""

from __future__ import annotations

import os

import pytest
from pyspark import AccumulatorParam

from terrafold import tasks
from terrafold.operators import skew
from terrafold.session import build_session
from tests import awkward
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check queries on this folder under TEST_DATA_DIR, or `awkward`",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", None) or ["sf0.01", "awkward"]
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("terrafold-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables(spark) -> Tables:
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def largest_group(spark, monkeypatch):
    """Provide a function that patches a module's `map_groups` and returns an accumulator of the maximum group size."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    def track_max_group_size(module):
        max_group_size = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

        def map_groups(df, keys, task, *args, **kwargs):
            def instrumented_task(key, rows):
                max_group_size.add(len(rows))
                return task(key, rows)

            return tasks.map_groups(df, keys, instrumented_task, *args, **kwargs)

        monkeypatch.setattr(module, "map_groups", map_groups)
        return max_group_size

    return track_max_group_size


@pytest.fixture
def largest_share(monkeypatch):
    """Provide a function that makes `join_skewed` treat every table as too large to broadcast.

    It takes the target row count per salt bucket and returns a callable that reports the largest bucket size so far.
    """

    def force_salting(rows_per_bucket: int):
        original_deal = skew.SkewedKeys.deal
        bucket_counts = []

        def deal_spy(skewed_keys, df, by):
            salted_df = original_deal(skewed_keys, df, by)
            bucket_counts.append(
                salted_df.groupBy(*skewed_keys._keys, "share").count().dropna()
            )
            return salted_df

        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "SHARE_ROWS", rows_per_bucket)
        monkeypatch.setattr(skew.SkewedKeys, "deal", deal_spy)
        return lambda: max(
            counts_df.groupBy().max("count").first()[0] or 0
            for counts_df in bucket_counts
        )

    return force_salting


@pytest.fixture
def calls(monkeypatch):
    """Provide a function that spies on a module's named function and returns a list collecting its return values."""

    def spy_on(module, name: str) -> list:
        original, results = getattr(module, name), []

        def spy(*args, **kwargs):
            results.append(original(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, spy)
        return results

    return spy_on
