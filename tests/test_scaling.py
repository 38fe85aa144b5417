"""Optimizations for large, skewed data: key salting, size-checked broadcasts and scan pruning."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from terrafold.operators import boxes, points, skew
from terrafold.operators.skew import SkewedKeys, broadcast_if_small, join_skewed
from terrafold.session import (
    TILE_SETTINGS,
    get_shared_folder,
    temporary_settings,
    tune_for_tiles,
)
from terrafold.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_salted_join_splits_hot_key_evenly_without_losing_rows(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, 0, id % 50 + 1) AS key"
    )
    right_df = spark.range(102).selectExpr("id % 51 AS key")
    bucket_sizes_pdf = (
        SkewedKeys(skewed_df, ["key"], 100)
        .join(skewed_df, right_df, by=["id"])
        .groupBy("key", "share")
        .count()
        .toPandas()
    )
    assert bucket_sizes_pdf["count"].sum() == 2 * 3000
    assert bucket_sizes_pdf["count"].max() < 2 * 150
    assert (bucket_sizes_pdf.key == 0).sum() == 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_join_balances_hot_and_null_keys_across_partitions(
    spark, largest_share, how
):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    get_max_bucket_size = largest_share(20)
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = join_skewed(skewed_df, right_df, ["key"], by=["id"], how=how)
        assert (
            joined_df.orderBy("id").collect()
            == skewed_df.join(right_df, "key", how).orderBy("id").collect()
        )
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .groupBy()
            .max("count")
            .first()[0]
            < 600
        )
    assert get_max_bucket_size() < 40


def test_salt_bucket_size_grows_to_limit_number_of_salted_keys(
    spark, monkeypatch, largest_share
):
    get_max_bucket_size = largest_share(5)
    monkeypatch.setattr(skew, "MAX_CROWDED_KEYS", 10)
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, 0, id % 50 + 1) AS key"
    )
    assert (
        join_skewed(skewed_df, spark.range(51).toDF("key"), ["key"], by=["id"]).count()
        == 3000
    )
    assert 200 < get_max_bucket_size() <= 300


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_when_row_count_is_within_threshold(
    spark, plan, max_rows, join
):
    assert join in plan(
        spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows=max_rows), "id"
        )
    )


def test_bounding_box_over_a_million_tiles_has_no_hot_key(spark):
    tiles_df = spark.range(1_000_000).selectExpr(
        "id % 1000 AS tile_col", "id div 1000 AS tile_row"
    )
    bounds = [(0, 0, 255_999, 255_999), (300, 300, 310, 310)]
    boxes_df = spark.createDataFrame(
        bounds, "first_col long, first_row long, last_col long, last_row long"
    )
    key_counts_pdf = (
        boxes.join_candidate_tiles(boxes_df, tiles_df)
        .groupBy("scale", "block_col", "block_row", "share")
        .count()
        .toPandas()
    )
    assert (
        set(key_counts_pdf.scale) == {0, 9}
        and key_counts_pdf["count"].max() < 1.1 * boxes.TILES_PER_KEY
    )
    assert key_counts_pdf["count"].sum() == 1_000_001


def test_filter_does_not_recompute_reprojection(spark, plan):
    raw_df = spark.range(1).selectExpr(
        "int(id + 32631) AS epsg", "double(id) AS x", "double(id) AS y", "1D AS z"
    )
    assert plan(points.filter_usable(points.reproject(raw_df))).count("ATAN2") == 1


def test_tuning_preserves_user_settings(spark):
    session, (overridden_key, unset_key, *_) = spark.newSession(), TILE_SETTINGS
    session.conf.set(overridden_key, "77")
    tune_for_tiles(session)
    assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
        "77",
        TILE_SETTINGS[unset_key],
    )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
