"""Input tables: one Parquet file or folder per table, read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrafold.functions.grid import BASE_ZOOM
from terrafold.operators.tiles import select_level
from terrafold.session import tune_for_tiles

_VERTICES_TYPE = "array<struct<x: double, y: double>>"
_FILES_SCHEMA = "file_id long, file_name string, received_at timestamp, content binary"
SCHEMAS = {
    "lidar_points": (
        "point_id long, sheet_id long, flight_line_id long, x double, y double, z double, intensity int, "
        "return_number int, return_count int, scan_angle int, class_code int, "
        "acquired_at timestamp, received_at timestamp"
    ),
    "las_files": _FILES_SCHEMA,
    "las_second_delivery": _FILES_SCHEMA,
    "raster_tiles": "layer_name string, zoom int, tile_col long, tile_row long, cells array<double>",
    "layer_attributes": "layer_name string, zoom int, attr_name string, attr_json string",
    "color_ramps": "ramp_name string, class_no int, rgba long",
    "dem_patches": (
        "patch_id long, first_col long, first_row long, n_cols int, n_rows int, cells array<double>, "
        "surveyed_at timestamp, received_at timestamp"
    ),
    "viewers": "viewer_id long, lon double, lat double, height_m double, range_m double",
    "tile_requests": "request_id long, client_id long, url_path string, requested_at timestamp, received_at timestamp",
    "parcels": f"parcel_id long, land_use string, ring {_VERTICES_TYPE}",
    "dike_lines": f"dike_id long, design_z double, crest {_VERTICES_TYPE}",
    "control_points": "mark_id long, x double, y double, z double, land_cover string, measured_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `<data_dir>/<name>.parquet`."""
    tune_for_tiles(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_layer(
    spark: SparkSession, data_dir: str, layer_name: str = "dem", zoom: int = BASE_ZOOM
) -> DataFrame:
    """Read the tiles of one layer and zoom from the raster_tiles table."""
    return select_level(read_table(spark, data_dir, "raster_tiles"), layer_name, zoom)


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the columns declared for table `name`. Raises ValueError on a missing column or type mismatch."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"not a {name} table: {'; '.join(errors)}")
    return df.select(*expected_schema.names)
