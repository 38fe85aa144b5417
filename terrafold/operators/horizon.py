"""Unlimited-range viewsheds over a layer of any size, computed in two passes over its tiles.

Rays are cast from the observer. A ray's *horizon* is the running maximum slope to the terrain, in metres per step.
A cell is visible if its own slope is at least the horizon interpolated between the two adjacent rays.

1. Compute each tile's maximum slope for every ray that crosses it. This runs map-side; only boundary cells are
   shuffled, to be combined with those of neighbouring tiles and account for the seams between them.
2. Take a running maximum along each *bundle* of adjacent rays to get its entry horizons for each tile.
3. Retrace each tile's rays from the entry horizons to compute cell visibility. A tile whose peak is below all
   entry horizons is fully occluded, so its heights are never shuffled.

The number of passes is independent of the viewing distance. The ray count doubles whenever the distance does, so
rays stay a fraction of a cell apart everywhere and the number of rays per tile is roughly constant.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from terrafold.functions.grid import TILE_KEYS, TILE_BYTES, TILE_SIZE
from terrafold.functions.scalars import explode_range
from terrafold.kernels.arrays import FOUR_NEIGHBOURS, as_grid, shift_grid
from terrafold.kernels.fans import (
    OCTANTS,
    RayFan,
    blend,
    iter_ray_fans,
    may_reach_horizon,
)
from terrafold.operators.skew import broadcast_if_small, force_sort_merge_join
from terrafold.operators.tiles import TILES_SCHEMA, PaddedTile, explode_halo_pieces
from terrafold.session import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from terrafold.tasks import Output, Record, Rows, map_cogroups, map_groups, map_rows

MIN_DENSITY = 11
EXACT_STEPS = 8
RAYS_PER_BUNDLE = 256
_BUNDLE_KEYS = ["fan", "density", "bundle"]
# A bundle's intersection with a tile: the tile's end coordinates and its slope for each ray, starting at `first`.
# `rises` has one extra element, for the ray after the last.
_CROSSING_SCHEMA = (
    "fan int, density int, bundle long, u long, v long, first int, rises array<double>"
)
_ENTRY_HORIZONS_SCHEMA = "tile_col long, tile_row long, fan int, ray long, horizons array<double>, is_open boolean"
_PADDED_TILE_SIZE = TILE_SIZE + 2
_BOUNDARY_CELLS = np.argwhere(
    np.pad(np.zeros((TILE_SIZE - 2,) * 2), 1, constant_values=1)
).T


@dataclass(frozen=True)
class Observer:
    """A viewpoint, defined by a cell and an altitude over its centre."""

    cell_col: int
    cell_row: int
    z: float


def viewshed(
    tiles: DataFrame, observers: Sequence[Observer], min_density: int = MIN_DENSITY
) -> DataFrame:
    """Return the tiles with data cells set to 1 if visible to any observer and 0 otherwise. Nodata never occludes."""

    def iter_tile_fans(
        tile: Record | PaddedTile, padded: np.ndarray
    ) -> Iterator[tuple[int, RayFan]]:
        for observer_index, observer in enumerate(observers):
            top = tile.tile_row * TILE_SIZE - observer.cell_row
            left = tile.tile_col * TILE_SIZE - observer.cell_col
            for fan in iter_ray_fans(padded - observer.z, top, left, min_density):
                yield observer_index * len(OCTANTS) + fan.octant, fan

    def emit_crossings_and_boundaries(tile: Record) -> Output:
        values = as_grid(tile.cells)
        for fan_id, fan in iter_tile_fans(
            tile, np.pad(values, 1, constant_values=np.nan)
        ):
            yield {
                **_build_crossing_rows(fan_id, fan, fan.inner_rises()),
                "peak": fan.peak(),
            }
        for row_offset, col_offset in ((0, 0), *FOUR_NEIGHBOURS):
            # Convert to indices in the destination tile's padded grid.
            rows, cols = _BOUNDARY_CELLS + [
                [1 - row_offset * TILE_SIZE],
                [1 - col_offset * TILE_SIZE],
            ]
            in_bounds = (np.minimum(rows, cols) >= 0) & (
                np.maximum(rows, cols) < _PADDED_TILE_SIZE
            )
            dest_key = {
                "tile_col": tile.tile_col + col_offset,
                "tile_row": tile.tile_row + row_offset,
            }
            yield {
                **dest_key,
                "places": (rows * _PADDED_TILE_SIZE + cols)[in_bounds],
                "heights": values[*_BOUNDARY_CELLS[:, in_bounds]],
            }

    def emit_seam_crossings(tile: Record, boundaries: Rows) -> Output:
        padded = np.full((_PADDED_TILE_SIZE, _PADDED_TILE_SIZE), np.nan)
        padded.flat[boundaries["places"]] = boundaries["heights"]
        for fan_id, fan in (
            () if np.isnan(shift_grid(padded)).all() else iter_tile_fans(tile, padded)
        ):
            yield _build_crossing_rows(fan_id, fan, fan.seam_rises())

    def compute_visibility(key: Record, pieces: Rows, entry_horizons: Rows) -> Output:
        tile = PaddedTile(key, pieces, EXACT_STEPS)
        visible = np.zeros((TILE_SIZE, TILE_SIZE), bool)
        for observer in observers:
            if (observer.cell_col // TILE_SIZE, observer.cell_row // TILE_SIZE) == (
                tile.tile_col,
                tile.tile_row,
            ):
                visible[
                    observer.cell_row % TILE_SIZE, observer.cell_col % TILE_SIZE
                ] = True
        for fan_id, fan in iter_tile_fans(tile, tile.values):
            horizon = np.full(len(fan.rays), -np.inf)
            for bundle in entry_horizons.where(entry_horizons["fan"] == fan_id):
                horizon[bundle.ray - fan.rays[0] :][
                    : len(bundle.horizons)
                ] = bundle.horizons
            if may_reach_horizon(fan.peak(), horizon):
                fan.cells(visible)[...] |= fan.visible(horizon)
        yield {
            "cells": np.where(
                np.isnan(shift_grid(tile.values, collar=EXACT_STEPS)), np.nan, visible
            )
        }

    def mark_occluded(tile: Record) -> Output:
        yield {"cells": np.where(np.isnan(as_grid(tile.cells)), np.nan, 0.0)}

    schema = f"tile_col long, tile_row long, {_CROSSING_SCHEMA}, peak double, places array<int>, heights array<double>"
    tile_summaries, metrics = materialize_and_measure(
        map_rows(tiles, emit_crossings_and_boundaries, schema),
        density="coalesce(max(density), 0)",
        size="16 * coalesce(sum(array_size(rises)), 0)",
        rim_size="12 * coalesce(sum(array_size(places)), 0)",
    )
    boundaries = tile_summaries.dropna(subset="places").select(
        *TILE_KEYS, "places", "heights"
    )
    seams = materialize(
        map_groups(
            boundaries,
            TILE_KEYS,
            emit_seam_crossings,
            _CROSSING_SCHEMA,
            size=metrics["rim_size"],
        )
    )
    crossings = (
        tile_summaries.dropna(subset="bundle")
        .drop("places", "heights")
        .unionByName(seams, allowMissingColumns=True)
    )
    if metrics["density"] > min_density:
        inherited = _compute_inherited_slopes(crossings, min_density, metrics["size"])
        crossings = crossings.unionByName(inherited, allowMissingColumns=True)
    entry_horizons = materialize(
        map_groups(
            crossings,
            _BUNDLE_KEYS,
            _propagate_horizons,
            _ENTRY_HORIZONS_SCHEMA,
            size=metrics["size"],
        )
    )

    candidate_tiles, tile_count = materialize_and_count(
        entry_horizons.where("is_open").select(*TILE_KEYS).distinct()
    )
    candidate_tiles = broadcast_if_small(candidate_tiles, tile_count)
    cogroup_inputs = (
        df.join(candidate_tiles, TILE_KEYS, "left_semi")
        for df in (explode_halo_pieces(tiles, EXACT_STEPS), entry_horizons)
    )
    visibility_tiles = map_cogroups(
        *cogroup_inputs,
        TILE_KEYS,
        compute_visibility,
        TILES_SCHEMA,
        size=tile_count * TILE_BYTES,
    )
    return visibility_tiles.union(
        map_rows(
            tiles.join(candidate_tiles, TILE_KEYS, "left_anti"),
            mark_occluded,
            TILES_SCHEMA,
        )
    )


def _build_crossing_rows(number: int, fan: RayFan, rises: np.ndarray) -> dict:
    fan_columns = {
        "fan": number,
        "density": fan.density,
        "u": fan.u[-1],
        "v": fan.v[-1],
    }
    bundles, starts, counts = np.unique(
        fan.rays // RAYS_PER_BUNDLE, return_index=True, return_counts=True
    )
    rises = np.r_[rises, -np.inf]
    bundle_slopes = [
        rises[start : start + count + 1] for start, count in zip(starts, counts)
    ]
    return {
        **fan_columns,
        "bundle": bundles,
        "first": fan.rays[starts] % RAYS_PER_BUNDLE,
        "rises": bundle_slopes,
    }


def _compute_inherited_slopes(
    crossings: DataFrame, min_density: int, size: int
) -> DataFrame:
    """For each bundle, look up the maximum slopes of the adjacent lower-density rays closer to the observer."""

    def aggregate_max_slopes(_: Record, rows: Rows) -> Output:
        max_slopes = np.full((2, RAYS_PER_BUNDLE), -np.inf)
        for row in rows:
            ray_slopes = max_slopes[:, row.first : row.first + len(row.rises) - 1]
            np.maximum(ray_slopes, [row.rises[:-1], row.rises[1:]], out=ray_slopes)
        yield {"rises": max_slopes[0], "besides": max_slopes[1]}

    schema = "rises array<double>, besides array<double>"
    max_slopes = materialize(
        map_groups(
            crossings,
            _BUNDLE_KEYS,
            aggregate_max_slopes,
            schema,
            keep=_BUNDLE_KEYS,
            size=size,
        )
    )
    lookups = max_slopes.where(col("density") > min_density)
    lookups = lookups.select(
        *_BUNDLE_KEYS,
        explode_range(min_density, col("density") - 1).alias("inner_density"),
    )
    lookups = lookups.selectExpr(
        "*", "shiftright(bundle, density - inner_density) AS inner_bundle"
    )
    inner_slopes = max_slopes.withColumnsRenamed(
        {"density": "inner_density", "bundle": "inner_bundle"}
    )
    start = f"int(shiftright(bundle * {RAYS_PER_BUNDLE}, density - inner_density) % {RAYS_PER_BUNDLE}) + 1"
    length = f"greatest(shiftright({RAYS_PER_BUNDLE}, density - inner_density), 1)"
    slice_exprs = (
        f"slice({name}, {start}, {length}) AS {name}" for name in ("rises", "besides")
    )
    joined = lookups.join(
        force_sort_merge_join(inner_slopes), ["fan", "inner_density", "inner_bundle"]
    )
    return joined.selectExpr(
        *_BUNDLE_KEYS, "inner_density", "0L AS u", "0L AS v", *slice_exprs
    )


def _propagate_horizons(key: Record, rows: Rows) -> Output:
    """Compute a bundle's entry horizons for each tile, and whether the tile's peak may reach any of them."""
    horizons = np.full(RAYS_PER_BUNDLE, -np.inf)
    entries = []
    for row in rows.where(rows["u"] == 0):
        position = (
            key.bundle * RAYS_PER_BUNDLE + np.arange(RAYS_PER_BUNDLE)
        ) / 2.0 ** (key.density - row.inner_density)
        ray = position.astype(int) - int(position[0])
        weight = position % 1
        np.maximum(
            horizons, blend(row.rises[ray], row.besides[ray], weight), out=horizons
        )
    sort_key = attrgetter("u", "v")
    for _, tile_crossings in itertools.groupby(
        sorted(rows.where(rows["u"] > 0), key=sort_key), sort_key
    ):
        entry_horizons = horizons.copy()
        for row in tile_crossings:
            ray_slice = np.s_[row.first : row.first + len(row.rises) - 1]
            np.maximum(horizons[ray_slice], row.rises[:-1], out=horizons[ray_slice])
            if row.peak is not None:
                ray = key.bundle * RAYS_PER_BUNDLE + row.first
                entries.append(
                    (
                        row.tile_col,
                        row.tile_row,
                        ray,
                        entry_horizons[ray_slice],
                        may_reach_horizon(row.peak, entry_horizons[ray_slice]),
                    )
                )
    yield dict(
        zip((*TILE_KEYS, "ray", "horizons", "is_open"), map(list, zip(*entries)))
    )
