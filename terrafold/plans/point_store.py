"""Job: load raw points into a spatially ordered store and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, TILE_KEYS
from terrafold.functions.scalars import named
from terrafold.operators.points import rejection_reason, filter_usable
from terrafold.operators.skew import force_sort_merge_join
from terrafold.operators.tiles import filter_by_tiles
from terrafold.session import materialize_and_measure
from terrafold.sources.manifest import AppendOnlyTable
from terrafold.sources.tables import SCHEMAS, enforce_schema

_REJECTION_REASONS = ("missing", "not_finite", "off_grid")


class PointStore:
    """A folder with two append-only tables: `points`, Z-ordered by zoom-18 tile, and `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["lidar_points"]
        self.points = AppendOnlyTable(
            spark,
            f"{folder}/points",
            f"{schema}, tile_col long, tile_row long, z_index long",
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", f"{schema}, reason string"
        )

    def load(self, raw_points: DataFrame) -> None:
        """Deduplicate by point_id and append the points not yet in either table, so the load is idempotent."""
        raw_points = enforce_schema(raw_points, "lidar_points")
        new_points = raw_points.dropDuplicates(["point_id"]).join(
            force_sort_merge_join(self._known_ids(raw_points)), "point_id", "left_anti"
        )
        new_points, metrics = materialize_and_measure(
            new_points.withColumn("reason", rejection_reason()),
            points="count(*)",
            rejected="count(reason)",
        )
        if metrics["points"] > metrics["rejected"]:
            valid_points = (
                filter_usable(new_points)
                .withColumns(grid.point_to_tile(BASE_ZOOM))
                .withColumn("z_index", grid.z_index())
            )
            # Including point_id in the range partitioning key spreads a skewed tile over several files.
            sort_keys = ["z_index", "point_id"]
            self.points.append(
                valid_points.repartitionByRange(*sort_keys).sortWithinPartitions(
                    *sort_keys
                )
            )
        if metrics["rejected"]:
            self.quarantine.append(new_points.dropna(subset="reason"))

    def account_for(self, raw_points: DataFrame) -> DataFrame:
        """Reconcile a load per sheet: count input rows, duplicates, rejects by reason, and stored points and tiles."""
        report = raw_points.groupBy("sheet_id").agg(
            count("*").alias("rows_in"),
            (count("*") - count_distinct("point_id")).alias("repeats"),
        )
        rejected_counts = (
            count_if(col("reason") == reason).alias(reason)
            for reason in _REJECTION_REASONS
        )
        stored_counts = count("*").alias("stored"), count_distinct(*TILE_KEYS).alias(
            "tiles"
        )
        for table, counts in (
            (self.quarantine, rejected_counts),
            (self.points, stored_counts),
        ):
            report = report.join(
                force_sort_merge_join(table.read().groupBy("sheet_id").agg(*counts)),
                "sheet_id",
                "left",
            )
        return report.fillna(0)

    def _known_ids(self, raw_points: DataFrame) -> DataFrame:
        """Return existing ids that `raw_points` may duplicate. Duplicates share a location, so skip other tiles."""
        stored = self.points.read()
        if self.points.parts:
            stored = filter_by_tiles(
                stored,
                filter_usable(raw_points).select(*named(grid.point_to_tile(BASE_ZOOM))),
            )
        return stored.select("point_id").union(
            self.quarantine.read().select("point_id")
        )
