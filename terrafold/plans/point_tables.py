"""Jobs: load a folder of LAS files of any point format into one table, either as is or labelled by a saved model.

Both jobs write three tables to their output folder: `points`; `files`, which maps each file_id to its path; and
`quarantine`, which lists the files that cannot be decoded or declare no supported coordinate system.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from terrafold import storage
from terrafold.operators import learning
from terrafold.operators.deliveries import rejected_files
from terrafold.operators.points import reproject, filter_usable
from terrafold.session import materialize
from terrafold.sources import las
from terrafold.sources.manifest import write_report

_MEASUREMENT_COLUMNS = ["x", "y", "z", "intensity", "return_number", "return_count"]


def load_delivery(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    file_id: Column | None = None,
) -> DataFrame:
    """Write every record with its attributes, reprojected to Web Mercator, and return the written table.

    Points outside the Web Mercator bounds are dropped; duplicate files and points are kept. `file_id` is an
    expression that derives a file's id from its `path`, and defaults to a hash.
    """
    return write_report(
        _read_delivery_points(spark, input_folder, output_folder, file_id),
        f"{output_folder}/points",
    )


def train_classifier(
    points: DataFrame, model_folder: str, held_out: Column | None = None
) -> DataFrame:
    """Train a ground/vegetation/building classifier on the class_code of lidar points and save it to a new folder.

    Return point_id, label, held_out and predicted for each usable point. `held_out` points are excluded from training.
    """
    points = filter_usable(points).select(
        "point_id", "class_code", *_MEASUREMENT_COLUMNS
    )
    label_cols = {
        "label": learning.point_label(),
        "held_out": lit(False) if held_out is None else held_out,
    }
    features = materialize(
        learning.with_point_features(points)
        .withColumns(label_cols)
        .drop("class_code", *_MEASUREMENT_COLUMNS)
    )
    model = learning.train_point_classifier(features.where(~col("held_out")))
    model.save(model_folder)
    return learning.classify_points(model, features).select(
        "point_id", "label", "held_out", "predicted"
    )


def label_delivery(
    spark: SparkSession,
    model_folder: str,
    input_folder: str,
    output_folder: str,
    file_id: Column | None = None,
) -> DataFrame:
    """Like `load_delivery`, but write each point's position, vendor `label` and the saved model's `predicted` label."""
    if not storage.exists(spark, f"{model_folder}/metadata"):
        raise FileNotFoundError(f"there is no model in {model_folder}")
    model = PipelineModel.load(model_folder)
    points = materialize(
        _read_delivery_points(spark, input_folder, output_folder, file_id)
    )
    predictions = learning.classify_points(
        model, learning.with_point_features(points, once_per_id=False)
    )
    rows = predictions.select(
        "file_id",
        "record_no",
        "x",
        "y",
        "z",
        learning.point_label().alias("label"),
        "predicted",
    )
    return write_report(rows, f"{output_folder}/points")


def _read_delivery_points(
    spark: SparkSession, input_folder: str, output_folder: str, file_id: Column | None
) -> DataFrame:
    headers = las.read_headers(spark, input_folder, extended=True)
    write_report(rejected_files(headers, need_crs=True), f"{output_folder}/quarantine")
    valid_files = headers.dropna(subset="epsg").withColumn(
        "file_id", xxhash64("path") if file_id is None else file_id
    )
    write_report(
        valid_files.select("file_id", "path", "point_format", "epsg", "num_points"),
        f"{output_folder}/files",
    )
    points = reproject(las.read_points(valid_files, keep=["file_id"], attributes=True))
    return points.select("file_id", "record_no", "epsg", "x", "y", "z", *las.ATTRIBUTES)
