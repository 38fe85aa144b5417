"""Catalog of tiled raster layers and their attributes, stored as Parquet tables tracked by a manifest.

    tiles/write=.../layer=.../zoom=.../block=.../    one Z-order block, in files with disjoint, sorted key ranges
    points/.../region=.../                           source points of a delivery used to triangulate a layer
    attributes/.../                                  layer_name, zoom, attr_name, attr_json
    manifest/<version>.json                          live folders and the metadata of each layer and zoom

A *level* is one layer at one zoom. Writes have two phases: `stage` writes tiles that are not yet visible to
readers, and `commit` publishes them together with their metadata and attributes. Each tile is stored with
summary statistics, so reports and histograms never need to read the cells.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, shiftright

from terrafold import storage
from terrafold.functions import grid
from terrafold.functions.grid import LEVEL_KEYS, LEVEL_TILE_KEYS, TILE_KEYS, TILE_BYTES
from terrafold.operators.distribution import SKETCH_SCHEMA, build_sketch
from terrafold.operators.layout import BOUNDS_COLUMNS, compute_key_bounds
from terrafold.operators.skew import broadcast_if_small
from terrafold.operators.stretches import PARTITION_BITS, get_tile_range_bits
from terrafold.operators.tiles import (
    STATISTICS_SCHEMA,
    filter_by_tiles,
    statistics,
    with_region,
)
from terrafold.session import task_count, tune_for_tiles
from terrafold.sources.manifest import Manifest, create_empty_df
from terrafold.sources.tables import SCHEMAS
from terrafold.tasks import summarize_arrays

METADATA = "metadata"
HISTOGRAM = "histogram"
ATTRIBUTE_KEY = [*LEVEL_KEYS, "attr_name"]
_ATTRIBUTES_SCHEMA = SCHEMAS["layer_attributes"]
_FORMAT_VERSION = 2
_SUMMARY_SCHEMA = f"{STATISTICS_SCHEMA}, {SKETCH_SCHEMA}"
_STORED_TILES_SCHEMA = f"{SCHEMAS['raster_tiles']}, summary struct<{_SUMMARY_SCHEMA}>, z_index long, write string, layer string, block long"
_STORED_POINTS_SCHEMA = "x double, y double, z double, tile_col long, tile_row long, region long, delivery string"
# Keep folder names ASCII-only and unique, even on case-insensitive file systems.
_LAYER_FOLDER_EXPR = "regexp_replace(left(layer_name, 40), '[^A-Za-z0-9-]', '_') || '-' || left(sha2(layer_name, 256), 16)"
# Readers never filter on cell values, and elevations rarely repeat enough to benefit from dictionary encoding.
# Interpolated elevations only compress with entropy coding, which Snappy lacks.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#cells.list.element": "false",
    "parquet.column.statistics.enabled#cells.list.element": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class Level:
    """Manifest entry for the stored tiles of one layer and zoom.

    `parts` maps folders to their tile counts, oldest first; tiles in newer parts supersede those in older ones.
    `run` is an arbitrary label for the job run that wrote the level. `deliveries` maps each source folder of LAS
    files used for triangulation to the folder that stores its points.
    """

    layer_name: str
    zoom: int
    parts: dict[str, int]
    metadata: dict | None
    run: int | None = None
    deliveries: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> tuple[str, int]:
        """Layer name and zoom."""
        return self.layer_name, self.zoom

    @property
    def stored_tiles(self) -> int:
        """Total tile count across all parts, including superseded tiles."""
        return sum(self.parts.values())

    def with_parts(self, start: int, stop: int | None) -> Level:
        """Return a copy of this level with only the given slice of its parts."""
        return replace(self, parts=dict(list(self.parts.items())[start:stop]))

    def overlaid_with(self, update: Level) -> Level:
        """Return the level that results from upserting the tiles of `update` into this one."""
        merged = replace(
            self,
            parts=self.parts | update.parts,
            deliveries=self.deliveries | update.deliveries,
        )
        if self.metadata is None:
            return merged
        old = self.metadata["bounds"]
        new = update.metadata["bounds"]
        bounds = {
            name: (min if name.endswith("min") else max)(old[name], new[name])
            for name in BOUNDS_COLUMNS
        }
        return replace(
            merged, metadata=_build_metadata(self.zoom, bounds), run=update.run
        )


class Catalog:
    """Reads and writes one catalog folder.

    Writes put up to 4^`block_bits` tiles in each partition folder; reads support any block size. The default
    scales with the cluster, from 4 files of 64 tiles (32 MB of cells each) on one machine to 64 files of 1,024
    tiles, which gives about 3,000 folders for 100 TB.

    Folders made obsolete by a commit are deleted only if this instance wrote them. Others are retained for
    readers of the previous version, and `obsolete_folders` lists them for the storage retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str, block_bits: int | None = None):
        tune_for_tiles(spark)
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        initial_state = {
            "format": _FORMAT_VERSION,
            "block_bits": [],
            "levels": [],
            "attributes": None,
            "marks": {},
        }
        self._manifest = Manifest(spark, self.folder, initial_state)
        if self._manifest.state.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"{folder} was written in another format; publish its layers to a new catalog"
            )
        # Each file in a partition folder needs its own task.
        file_count_bits = min((task_count(spark).bit_length() - 1) // 2, PARTITION_BITS)
        range_bits = get_tile_range_bits(spark)
        self._block_bits = (
            range_bits + file_count_bits if block_bits is None else block_bits
        )
        self._file_bits = max(
            min(range_bits, self._block_bits), self._block_bits - file_count_bits
        )
        self._all_block_bits = sorted(
            {self._block_bits, *self._manifest.state["block_bits"]}
        )
        self._own = storage.FolderManager(spark)

    def levels(
        self, layer_name: str | None = None, zoom: int | None = None
    ) -> list[Level]:
        """Return the committed levels, optionally filtered by layer and zoom."""
        levels = (Level(**entry) for entry in self._manifest.state["levels"])
        return [
            level
            for level in levels
            if layer_name in (None, level.layer_name) and zoom in (None, level.zoom)
        ]

    def layer_names(self) -> list[str]:
        """Return the distinct names of the layers that have tiles."""
        return sorted({level.layer_name for level in self.levels()})

    def exists(self, layer_name: str, zoom: int | None = None) -> bool:
        """Return whether a layer has committed tiles at `zoom`, or at any zoom if omitted."""
        return bool(self.levels(layer_name, zoom))

    def mark(self, name: str, default=None):
        """Return a progress marker that a job committed together with its tiles."""
        return self._manifest.state["marks"].get(name, default)

    def read(
        self,
        layer_name: str,
        zoom: int,
        keys: Collection[tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Read tile_col, tile_row and cells of an existing level. `keys` filters tiles and prunes other blocks."""
        if not self.exists(layer_name, zoom):
            raise LookupError(
                f"{self.folder} has no layer {layer_name!r} at zoom {zoom}"
            )
        tiles = self._current(self.levels(layer_name, zoom))
        if keys is not None:
            z_indices = {grid.tile_to_z_index(*key) for key in keys}
            blocks = {
                block for z_index in z_indices for block in self._blocks_of(z_index)
            }
            tiles = tiles.where(
                col("block").isin(blocks) & col("z_index").isin(z_indices)
            )
        return tiles.select(*TILE_KEYS, "cells")

    def read_tile(
        self, layer_name: str, zoom: int, tile_col: int, tile_row: int
    ) -> list[float] | None:
        """Return the cells of one tile, or None if it is missing. Only the partitions for its block are read."""
        if min(tile_col, tile_row) < 0:
            return None
        z_index = grid.tile_to_z_index(tile_col, tile_row)
        for level in self.levels(layer_name, zoom):
            for part in reversed(level.parts):
                blocks = (f"{part}/block={block}" for block in self._blocks_of(z_index))
                if existing := [
                    block
                    for block in blocks
                    if storage.exists(self.spark, f"{self.folder}/{block}")
                ]:
                    if (
                        row := self._read_parts(existing)
                        .where(col("z_index") == z_index)
                        .first()
                    ):
                        return row.cells
        return None

    def scan(
        self, levels: Iterable[Level] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read tiles with layer_name and zoom from all committed levels, or from `levels`, which may be staged.

        `only` holds the tile keys to select, with or without layer_name and zoom; other blocks are pruned.
        """
        return self._chosen(levels, only).select(*LEVEL_TILE_KEYS, "cells")

    def statistics(
        self, levels: Iterable[Level] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Like `scan`, but return each tile's data_cells, min_z, mean_z and max_z instead of its cells."""
        stat_columns = (
            f"summary.{name}" for name in ("data_cells", "min_z", "mean_z", "max_z")
        )
        return self._chosen(levels, only).select(*LEVEL_TILE_KEYS, *stat_columns)

    def outlines(self, levels: Iterable[Level]) -> DataFrame:
        """Like `scan`, but return each tile's sketch (see `distribution.build_sketch`) instead of its cells."""
        return self._chosen(levels, None).select(
            *LEVEL_TILE_KEYS, "summary.values", "summary.counts"
        )

    def points(self, folders: Iterable[str]) -> DataFrame:
        """Read x, y, z, tile key and region of the points in folders returned by `stage_points`."""
        reader = self.spark.read.schema(_STORED_POINTS_SCHEMA).option(
            "basePath", f"{self.folder}/points"
        )
        return reader.parquet(*(f"{self.folder}/{folder}" for folder in folders)).drop(
            "delivery"
        )

    def attributes(self) -> DataFrame:
        """Return all attributes, including the level metadata maintained by the catalog."""
        rows = [
            (*level.key, METADATA, json.dumps(level.metadata))
            for level in self.levels()
            if level.metadata
        ]
        if not rows:
            return self._stored_attributes()
        table = pa.table(
            list(map(list, zip(*rows))), names=[*ATTRIBUTE_KEY, "attr_json"]
        )
        return _upsert_attributes(
            self._stored_attributes(),
            self.spark.createDataFrame(table, _ATTRIBUTES_SCHEMA),
        )

    def attribute(self, layer_name: str, zoom: int, attr_name: str):
        """Return the parsed JSON value of one attribute. Raises LookupError if it is missing."""
        condition = _is_level(layer_name, zoom) & (col("attr_name") == attr_name)
        row = self.attributes().where(condition).first()
        if row is None:
            raise LookupError(
                f"layer {layer_name!r} has no attribute {attr_name!r} at zoom {zoom}"
            )
        return json.loads(row.attr_json or "null")

    def stage(
        self,
        tiles: DataFrame,
        run: int | None = None,
        tile_count: int = 0,
        prepartitioned: bool = False,
    ) -> list[Level]:
        """Write tiles of any layers and zooms without committing them, and return the staged levels.

        Set `prepartitioned` if the tiles are already partitioned by Z-order range, to skip the shuffle where
        possible. Otherwise they are repartitioned across enough tasks for `tile_count` tiles.
        """
        write_path = self._own.new(
            f"{self.folder}/tiles/write={self._manifest.version + 1:010d}-"
        )
        partition_cols = ["layer", "zoom", "block"]
        summary = summarize_arrays(
            tiles,
            "cells",
            lambda cells: statistics(cells) | build_sketch(cells),
            _SUMMARY_SCHEMA,
        )
        indexed_tiles = (
            tiles.selectExpr(
                *LEVEL_KEYS,
                "bigint(tile_col) AS tile_col",
                "bigint(tile_row) AS tile_row",
                "cells",
            )
            .withColumn("z_index", grid.z_index())
            .withColumns(
                {
                    "layer": expr(_LAYER_FOLDER_EXPR),
                    "block": shiftright("z_index", 2 * self._block_bits),
                }
            )
        )
        if not prepartitioned or self._file_bits > get_tile_range_bits(self.spark):
            num_tasks = task_count(self.spark, tile_count * TILE_BYTES)
            partition_id = pmod(
                F.hash(*partition_cols) + shiftright("z_index", 2 * self._file_bits),
                lit(num_tasks),
            )
            indexed_tiles = indexed_tiles.repartitionById(
                num_tasks, partition_id.cast("int")
            )
        # z_index is never negative; this only prevents constant folding. Spark would drop a constant layer or zoom
        # from the sort, and the writer would then replace that sort with its own, on the partition columns only.
        non_foldable_cols = {
            name: expr(f"if(z_index < 0, NULL, {name})") for name in ("layer", "zoom")
        }
        (
            indexed_tiles.withColumns({"summary": summary, **non_foldable_cols})
            .sortWithinPartitions(*partition_cols, "z_index")
            .write.partitionBy(*partition_cols)
            .options(**_PARQUET_OPTIONS)
            .parquet(write_path)
        )
        staged_tiles = self.spark.read.schema(_STORED_TILES_SCHEMA).parquet(write_path)
        prefix = write_path.removeprefix(f"{self.folder}/")
        return [
            Level(
                row.layer_name,
                row.zoom,
                {f"{prefix}/layer={row.layer}/zoom={row.zoom}": row.tiles},
                _build_metadata(row.zoom, {name: row[name] for name in BOUNDS_COLUMNS}),
                run,
            )
            for row in sorted(compute_key_bounds(staged_tiles, "layer").collect())
        ]

    def stage_points(self, points: DataFrame, zoom: int) -> str:
        """Write valid points by region and tile without a shuffle, and return the folder for `Level.deliveries`."""
        folder = self._own.new(f"{self.folder}/points/delivery=")
        tiled_points = with_region(
            points.select("x", "y", "z").withColumns(grid.point_to_tile(zoom))
        )
        tiled_points.sortWithinPartitions("region", *TILE_KEYS).write.partitionBy(
            "region"
        ).parquet(folder)
        return folder.removeprefix(f"{self.folder}/")

    def commit(
        self,
        levels: Sequence[Level] = (),
        attributes: DataFrame | None = None,
        drop: Sequence[tuple[str, int | None]] = (),
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically drop levels and their attributes, then publish `levels` and upsert `attributes`.

        `drop` lists (layer name, zoom) pairs; a zoom of None matches all zooms.
        """
        previous_folders = self._live_folders()
        retained = [
            level
            for level in self.levels()
            if level.key not in drop and (level.layer_name, None) not in drop
        ]
        levels_by_key = {level.key: level for level in (*retained, *levels)}
        changes = {
            "block_bits": self._all_block_bits,
            "levels": [asdict(levels_by_key[key]) for key in sorted(levels_by_key)],
            "marks": {**self._manifest.state["marks"], **(marks or {})},
        }
        if attributes is not None or (drop and self._manifest.state["attributes"]):
            stored_df = self._stored_attributes()
            for key in drop:
                stored_df = stored_df.where(~_is_level(*key))
            folder = self._own.new(f"{self.folder}/attributes/")
            (
                stored_df
                if attributes is None
                else _upsert_attributes(stored_df, attributes)
            ).write.parquet(folder)
            changes["attributes"] = folder.removeprefix(f"{self.folder}/")
        self._manifest.commit(**changes)
        for folder in previous_folders - self._live_folders():
            self._own.release(f"{self.folder}/{folder}")

    def write(
        self, tiles: DataFrame, overwrite: bool = False, tile_count: int = 0
    ) -> list[Level]:
        """Stage and commit about `tile_count` tiles as complete levels. Replacing a level requires `overwrite`."""
        levels = self.stage(tiles, tile_count=tile_count)
        existing = [level.key for level in levels if self.exists(*level.key)]
        if existing and not overwrite:
            raise FileExistsError(f"{self.folder} already holds {existing}")
        self.commit(levels, drop=existing)
        return levels

    def overlay(self, staged: Iterable[Level]) -> list[Level]:
        """Return the levels that result from upserting staged tiles, without rewriting existing tiles."""
        current = {level.key: level for level in self.levels()}
        return [
            current[level.key].overlaid_with(level) if level.key in current else level
            for level in staged
        ]

    def compact(self, layer_name: str, max_parts: int = 1) -> None:
        """Compact each level of a layer that upserts have fragmented into more than `max_parts` folders.

        Unless `max_parts` is 1, only the upserts are rewritten and the large initial write is left in place.
        """
        start = 0 if max_parts == 1 else 1
        fragmented = [
            level for level in self.levels(layer_name) if len(level.parts) > max_parts
        ]
        if fragmented:
            compacted = self.stage(
                self.scan(level.with_parts(start, None) for level in fragmented)
            )
            pairs = zip(fragmented, compacted)
            self.commit(
                [
                    replace(old, parts=old.with_parts(0, start).parts | new.parts)
                    for old, new in pairs
                ]
            )

    def load(self, tiles: DataFrame, attributes: DataFrame) -> None:
        """Import exported tiles and attributes as is, without deriving metadata."""
        self.commit(
            [replace(level, metadata=None) for level in self.stage(tiles)], attributes
        )

    def delete(self, layer_name: str, zoom: int | None = None) -> bool:
        """Drop a layer's tiles and attributes at one or all zooms, and return whether anything was dropped.

        The data is no longer visible, but files from earlier runs stay on disk and appear in `obsolete_folders`.
        """
        attributes = self._stored_attributes().where(_is_level(layer_name, zoom))
        has_data = self.exists(layer_name, zoom) or not attributes.isEmpty()
        if has_data:
            self.commit(drop=[(layer_name, zoom)])
        return has_data

    def obsolete_folders(self) -> list[str]:
        """List folders this version does not reference: dropped levels and orphaned output of interrupted jobs."""

        def list_at_depth(folder: str, depth: int) -> list[str]:
            if not depth:
                return [folder]
            names = storage.list_child_names(self.spark, f"{self.folder}/{folder}")
            return [
                path
                for name in names
                for path in list_at_depth(f"{folder}/{name}", depth - 1)
            ]

        unused = {
            *list_at_depth("tiles", 3),
            *list_at_depth("attributes", 1),
            *list_at_depth("points", 1),
        } - self._live_folders()
        return [f"{self.folder}/{folder}" for folder in sorted(unused)]

    def _live_folders(self) -> set[str]:
        data_folders = {
            part
            for level in self.levels()
            for part in (*level.parts, *level.deliveries.values())
        }
        return data_folders | {self._manifest.state["attributes"]} - {None}

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, _STORED_TILES_SCHEMA)
        reader = self.spark.read.schema(_STORED_TILES_SCHEMA).option(
            "basePath", f"{self.folder}/tiles"
        )
        return reader.parquet(*(f"{self.folder}/{part}" for part in parts))

    def _chosen(
        self, levels: Iterable[Level] | None, only: DataFrame | None
    ) -> DataFrame:
        tiles = self._current(self.levels() if levels is None else list(levels))
        if only is None:
            return tiles
        blocks = array(
            *(shiftright(grid.z_index(), 2 * bits) for bits in self._all_block_bits)
        )
        return filter_by_tiles(tiles, only.withColumn("block", explode(blocks)))

    def _blocks_of(self, z_index: int) -> set[int]:
        return {z_index >> 2 * bits for bits in self._all_block_bits}

    def _current(self, levels: Sequence[Level]) -> DataFrame:
        """Read the stored rows of `levels`, excluding those superseded by a later upsert (merge-on-read)."""
        tiles = self._read_parts([part for level in levels for part in level.parts])
        upsert_parts = {
            part: count
            for level in levels
            for part, count in level.with_parts(1, None).parts.items()
        }
        if not upsert_parts:
            return tiles
        upsert_keys = self._read_parts(list(upsert_parts)).select(
            "layer", "zoom", "z_index", "write"
        )
        join_conditions = [
            tiles[name] == upsert_keys[name] for name in ("layer", "zoom", "z_index")
        ]
        join_conditions.append(tiles["write"] < upsert_keys["write"])
        return tiles.join(
            broadcast_if_small(upsert_keys, sum(upsert_parts.values())),
            join_conditions,
            "left_anti",
        )

    def _stored_attributes(self) -> DataFrame:
        folder = self._manifest.state["attributes"]
        if folder is None:
            return create_empty_df(self.spark, _ATTRIBUTES_SCHEMA)
        return self.spark.read.schema(_ATTRIBUTES_SCHEMA).parquet(
            f"{self.folder}/{folder}"
        )


def _is_level(layer_name: str, zoom: int | None) -> Column:
    return (col("layer_name") == layer_name) & (
        lit(True) if zoom is None else col("zoom") == zoom
    )


def _upsert_attributes(attributes: DataFrame, updates: DataFrame) -> DataFrame:
    return attributes.join(updates, ATTRIBUTE_KEY, "left_anti").unionByName(updates)


def _build_metadata(zoom: int, bounds: dict[str, int]) -> dict:
    return {
        "crs": grid.CRS,
        "cell_type": grid.CELL_TYPE,
        "tile_size": grid.TILE_SIZE,
        "cell_width": grid.cell_width(zoom),
        "extent": grid.extent(zoom, **bounds),
        "bounds": bounds,
    }
