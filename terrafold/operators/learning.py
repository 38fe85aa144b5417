"""Models trained on points and layers. Each is fitted to a pre-aggregated table in a fixed order, so that
training is deterministic regardless of how the input is partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from terrafold.functions.scalars import normalize_label
from terrafold.operators.ground import with_height_over_terrain
from terrafold.operators.points import BUILDING, GROUND, VEGETATION
from terrafold.operators.ranks import compute_quantiles
from terrafold.operators.skew import broadcast_if_small
from terrafold.session import materialize, materialize_and_count

POINT_LABELS = ["ground", "vegetation", "building"]
_POINT_FEATURES = ["height_band", "intensity_band", "returns_before", "returns_after"]
_RELIEF_FEATURES = ["mean_z", "sd_z", "relief_m"]
_TRAINING_PARTITIONS = 4
_RELIEF_STEP = 0.05


def point_label() -> Column:
    """Map the vendor's class_code to ground, vegetation or building, or to null for any other code."""
    code = col("class_code")
    is_vegetation = code.isin(*VEGETATION)
    return (
        when(code == GROUND, "ground")
        .when(is_vegetation, "vegetation")
        .when(code == BUILDING, "building")
    )


def with_point_features(points: DataFrame, once_per_id: bool = True) -> DataFrame:
    """Add binned integer features that do not depend on class_code. Deduplicates on point_id by default."""

    def clamp(value: Column, low: float, high: float) -> Column:
        return least(greatest(value, lit(low)), lit(high))

    height = clamp(coalesce("height_m", lit(50.0)), 0.0, 50.0)
    return_number = col("return_number").cast("long")
    return with_height_over_terrain(points, once_per_id=once_per_id).withColumns(
        {
            "height_band": ceil(8 * sqrt(height)),
            "intensity_band": floor(12 * log(2 + clamp(col("intensity"), -1, 65535))),
            "returns_before": clamp(return_number - 1, 0, 2),
            "returns_after": clamp(col("return_count") - return_number, 0, 2),
        }
    )


def train_point_classifier(examples: DataFrame) -> PipelineModel:
    """Train a decision tree with balanced class weights on points with features and a `label`."""
    counts = materialize(
        examples.dropna(subset="label").groupBy("label", *_POINT_FEATURES).count()
    )
    label_totals = dict(counts.groupBy("label").sum("count").collect())
    if not label_totals:
        # With no training data, use one placeholder example so that the model always predicts ground.
        placeholder = [lit(POINT_LABELS[0]), *(lit(0) for _ in _POINT_FEATURES), lit(1)]
        counts, label_totals = examples.sparkSession.range(1).select(*placeholder).toDF(
            *counts.columns
        ), {POINT_LABELS[0]: 1}
    # Integer weights sum exactly, regardless of order.
    class_weights = lit(
        [
            16 * max(label_totals.values()) // label_totals.get(label, 1)
            for label in POINT_LABELS
        ]
    )
    target = array_position(lit(POINT_LABELS), col("label")).cast("int") - 1
    training_data = counts.withColumns(
        {
            "target": target,
            "weight": col("count") * class_weights[target].cast("double"),
        }
    )
    tree = DecisionTreeClassifier(
        labelCol="target", weightCol="weight", maxDepth=7, maxBins=64, seed=0
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=_POINT_FEATURES, outputCol="features"), tree]
    )
    return pipeline.fit(
        _repartition_deterministically(training_data, ["target", *_POINT_FEATURES])
    )


def classify_points(model: PipelineModel, points: DataFrame) -> DataFrame:
    """Add the `predicted` label to points with features."""
    predicted = lit(POINT_LABELS)[col("prediction").cast("int")]
    return model.transform(points).select(*points.columns, predicted.alias("predicted"))


def correct_heights(
    examples: DataFrame, df: DataFrame, min_examples: int = 3
) -> DataFrame:
    """Add corrected_z to rows with dem_z and land_cover, estimated from examples that also have the true z.

    The correction is the median error per land cover, which is robust to outliers. A land cover with fewer than
    `min_examples` examples falls back to the global median.
    """
    errors = examples.select(
        explode(array(normalize_label("land_cover"), lit(""))).alias("cover"),
        (col("z") - col("dem_z")).alias("value"),
        lit(1).alias("weight"),
    )
    medians, cover_count = materialize_and_count(
        compute_quantiles(errors, ["cover"], [1], parts=2)
    )
    global_median = medians.where(col("cover") == "").first()
    biases = broadcast_if_small(
        medians.where(col("total") >= min_examples).select("cover", "value"),
        cover_count,
    )
    joined = df.withColumn("cover", normalize_label("land_cover")).join(
        biases, "cover", "left"
    )
    correction = coalesce("value", lit(global_median.value if global_median else 0.0))
    return joined.select(*df.columns, (col("dem_z") + correction).alias("corrected_z"))


def cluster_terrain(blocks: DataFrame, clusters: int) -> DataFrame:
    """Add cluster_no using k-means on standardized mean_z, sd_z and relief_m. Clusters are numbered by mean height."""
    blocks = materialize(blocks)
    moments = blocks.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _RELIEF_FEATURES)
    ).first()
    scores = [
        (col(name) - mean) / sd if sd else lit(0.0)
        for name, (mean, sd) in zip(_RELIEF_FEATURES, moments)
    ]
    quantized = blocks.select(
        *(rint(score / _RELIEF_STEP) * _RELIEF_STEP for score in scores)
    ).toDF(*_RELIEF_FEATURES)
    training_data = _repartition_deterministically(
        quantized.groupBy(*_RELIEF_FEATURES).count(), _RELIEF_FEATURES
    )
    if training_data.isEmpty():
        return blocks.withColumn("cluster_no", lit(1))
    vectors = VectorAssembler(
        inputCols=_RELIEF_FEATURES, outputCol="features"
    ).transform(training_data)
    centroids = (
        KMeans(k=clusters, weightCol="count", maxIter=100, tol=0.005, seed=0)
        .fit(vectors)
        .clusterCenters()
    )
    distances = array(
        *(
            sum((score - coord) ** 2 for score, coord in zip(scores, centroid.tolist()))
            for centroid in centroids
        )
    )
    assigned = blocks.withColumn(
        "nearest", array_position(distances, array_min(distances)).cast("int")
    )
    clusters_by_height = (
        assigned.groupBy("nearest")
        .agg(avg("mean_z").alias("height"))
        .orderBy("height", "nearest")
        .collect()
    )
    cluster_no = array_position(
        lit([row.nearest for row in clusters_by_height]), col("nearest")
    )
    return assigned.withColumn("cluster_no", cluster_no.cast("int")).drop("nearest")


def _repartition_deterministically(df: DataFrame, keys: list[str]) -> DataFrame:
    return materialize(
        df.repartition(_TRAINING_PARTITIONS, *keys).sortWithinPartitions(*keys)
    )
