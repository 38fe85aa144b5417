"""Machine learning queries on points, field measurements and terrain. Every fifth ID is held out for validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM
from terrafold.operators import heights, learning, terrain
from terrafold.operators.points import filter_usable
from terrafold.operators.tiles import sample_sparse
from terrafold.plans.point_tables import label_delivery, train_classifier
from terrafold.queries.inputs import unpack_delivery, resolve_output_folder
from terrafold.session import materialize
from terrafold.sources import las
from terrafold.sources.tables import read_layer, read_table


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % 5 == 0


def learn_point_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ground/vegetation/building classifier, and use it to label every point."""
    model_folder = resolve_output_folder(spark, output_dir, "point-classifier")
    return train_classifier(
        read_table(spark, data_dir, "lidar_points"),
        model_folder,
        _is_held_out("point_id"),
    )


def label_new_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier on the survey points, then load it to label the second delivery."""
    model_folder, labelled_folder = (
        resolve_output_folder(spark, output_dir, name)
        for name in ("point-classifier", "labelled")
    )
    train_classifier(
        read_table(spark, data_dir, "lidar_points"),
        model_folder,
        _is_held_out("point_id"),
    )
    delivery_folder = unpack_delivery(spark, data_dir, "las_second_delivery")
    return label_delivery(
        spark, model_folder, delivery_folder, labelled_folder, las.archived_file_id()
    ).drop("x", "y", "z")


def learn_dem_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dem layer's bias for each land cover type, and apply the correction at the held-out control points."""
    control_points = filter_usable(
        heights.get_valid_measurements(read_table(spark, data_dir, "control_points"))
    )
    samples = sample_sparse(
        control_points.withColumns(grid.point_to_cell(BASE_ZOOM)),
        read_layer(spark, data_dir),
        "dem_z",
    )
    valid_samples = materialize(samples.dropna(subset="dem_z"))
    is_held_out = _is_held_out("mark_id")
    corrected = learning.correct_heights(
        valid_samples.where(~is_held_out), valid_samples.where(is_held_out)
    )
    return corrected.select(
        "mark_id", col("z").alias("measured_z"), "dem_z", "corrected_z"
    )


def learn_terrain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zoom-14 cells fully covered by the dem layer into six landform types."""
    return learning.cluster_terrain(
        terrain.compute_block_relief(read_layer(spark, data_dir), size=16), clusters=6
    )
