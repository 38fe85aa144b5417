"""Default colour ramps for rendering images when a job is not given a custom color_ramps table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from terrafold.operators.distribution import BUCKETS
from terrafold.sources.tables import SCHEMAS

# Evenly spaced RGB samples from two public-domain, perceptually uniform colour maps.
ANCHORS = {
    "viridis": (
        (68, 1, 84),
        (59, 82, 139),
        (33, 145, 140),
        (94, 201, 98),
        (253, 231, 37),
    ),
    "inferno": (
        (0, 0, 4),
        (87, 16, 110),
        (188, 55, 84),
        (249, 142, 9),
        (252, 255, 164),
    ),
}
_OPAQUE_ALPHA = 255


def default_ramps(spark: SparkSession) -> DataFrame:
    """Build a color_ramps table by linearly interpolating class colours between each ramp's anchors."""
    rows = []
    for name, anchors in ANCHORS.items():
        for class_no, position in enumerate(
            np.linspace(0, len(anchors) - 1, BUCKETS), 1
        ):
            channels = [
                round(np.interp(position, range(len(anchors)), channel))
                for channel in zip(*anchors)
            ]
            rows.append(
                {
                    "ramp_name": name,
                    "class_no": class_no,
                    "rgba": int.from_bytes([*channels, _OPAQUE_ALPHA]),
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMAS["color_ramps"])
