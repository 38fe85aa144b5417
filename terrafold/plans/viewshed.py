"""Job: compute and publish the viewshed of a few viewpoints on a stored elevation layer."""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode, expr, from_json, lit

from terrafold.functions import grid
from terrafold.functions.grid import BASE_ZOOM, EARTH_RADIUS, TILE_KEYS, TILE_SIZE
from terrafold.functions.scalars import named
from terrafold.operators import horizon
from terrafold.operators.lookouts import DEFAULT_HEIGHT_M, MAX_LATITUDE
from terrafold.plans.ingest import DEM_LAYER
from terrafold.plans.publish import publish_layer
from terrafold.sources.catalog import Catalog
from terrafold.sources.manifest import write_report

VIEWSHED_LAYER = "viewshed"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Viewpoint:
    """An observer position in degrees, `height_m` above the ground."""

    lon: float
    lat: float
    height_m: float = DEFAULT_HEIGHT_M

    def cell(self, zoom: int) -> tuple[int, int] | None:
        """Return the column and row of the viewpoint's cell, or None if it is outside the map bounds."""
        if not (abs(self.lon) < 180 and abs(self.lat) <= MAX_LATITUDE):
            return None
        x = EARTH_RADIUS * math.radians(self.lon)
        y = EARTH_RADIUS * math.atanh(math.sin(math.radians(self.lat)))
        return math.floor(grid.col_position(x, zoom)), math.floor(
            grid.row_position(y, zoom)
        )


# An observer standing on the dike, used by jobs when no viewpoint is specified.
DEFAULT_VIEWPOINT = Viewpoint(lon=-90.2528, lat=29.343032)


def compute_viewshed_tiles(
    tiles: DataFrame, viewpoints: Sequence[Viewpoint], zoom: int = BASE_ZOOM
) -> DataFrame:
    """Return tiles with 1 where the ground is visible from any viewpoint, and 0 otherwise.

    Raises ValueError if any viewpoint is not on a data cell.
    """

    def filter_tiles(keys: Collection[tuple[int, int]]) -> DataFrame:
        cols, rows = ({key[axis] for key in keys} for axis in (0, 1))
        return tiles.where(F.col("tile_col").isin(cols) & F.col("tile_row").isin(rows))

    observers, rejected = _resolve_viewpoints(filter_tiles, viewpoints, zoom)
    _raise_on_invalid_viewpoints(rejected)
    return horizon.viewshed(tiles, observers)


def publish_viewshed(
    catalog: Catalog,
    viewpoints: Sequence[Viewpoint] = (DEFAULT_VIEWPOINT,),
    dem_layer: str = DEM_LAYER,
    layer_name: str = VIEWSHED_LAYER,
    zoom: int = BASE_ZOOM,
    rejects_folder: str | None = None,
) -> None:
    """Publish the combined viewshed of the viewpoints from `zoom` down to 0, replacing any existing viewshed.

    Viewpoints that are not on a data cell are skipped and logged. If `rejects_folder` is set, they are also
    written there with a rejection reason. Raises ValueError without publishing if no viewpoint is valid.
    """
    observers, rejected = _resolve_viewpoints(
        partial(catalog.read, dem_layer, zoom), viewpoints, zoom
    )
    if rejects_folder:
        rows = [
            (float(viewpoint.lon), float(viewpoint.lat), reason)
            for viewpoint, reason in rejected.items()
        ]
        write_report(
            catalog.spark.createDataFrame(
                rows, "lon double, lat double, reason string"
            ),
            rejects_folder,
        )
    if not observers:
        _raise_on_invalid_viewpoints(rejected)
    for viewpoint, reason in rejected.items():
        log.warning(
            "left out the viewpoint at lon %s, lat %s: %s",
            viewpoint.lon,
            viewpoint.lat,
            reason,
        )
    viewshed = horizon.viewshed(catalog.read(dem_layer, zoom), observers)
    publish_layer(
        catalog,
        viewshed,
        layer_name,
        zoom,
        catalog.levels(dem_layer, zoom)[0].stored_tiles,
        replace=True,
    )


def _resolve_viewpoints(
    read_tiles: Callable[[Collection[tuple[int, int]]], DataFrame],
    viewpoints: Sequence[Viewpoint],
    zoom: int,
) -> tuple[list[horizon.Observer], dict[Viewpoint, str]]:
    """Return the distinct observers on data cells and a rejection reason for each remaining viewpoint.

    Only the tiles that contain a viewpoint are requested from `read_tiles`.
    """
    if not viewpoints:
        raise ValueError("a viewshed needs a viewpoint")
    cells = {viewpoint: viewpoint.cell(zoom) for viewpoint in viewpoints}
    indices_by_tile = defaultdict(list)
    for col, row in set(cells.values()) - {None}:
        indices_by_tile[col // TILE_SIZE, row // TILE_SIZE].append(
            row % TILE_SIZE * TILE_SIZE + col % TILE_SIZE
        )
    indices_json = json.dumps(
        {f"{col}/{row}": indices for (col, row), indices in indices_by_tile.items()}
    )
    flat_index = explode(
        from_json(lit(indices_json), "map<string, array<int>>")[
            concat_ws("/", *TILE_KEYS)
        ]
    )
    samples = (
        read_tiles(indices_by_tile)
        .withColumn("place", flat_index)
        .select(*named(grid.flat_index_to_cell()), expr("cells[place]"))
    )
    elevations = {(col, row): z for col, row, z in samples.collect()}

    observers, rejected = [], {}
    for viewpoint, cell in cells.items():
        if cell not in elevations:
            rejected[viewpoint] = "no_tile" if cell else "no_position"
        elif elevations[cell] is None or not math.isfinite(elevations[cell]):
            rejected[viewpoint] = "nodata"
        else:
            observers.append(
                horizon.Observer(*cell, elevations[cell] + viewpoint.height_m)
            )
    return list(dict.fromkeys(observers)), rejected


def _raise_on_invalid_viewpoints(rejected: dict[Viewpoint, str]) -> None:
    for viewpoint, reason in rejected.items():
        raise ValueError(
            f"the viewpoint at lon {viewpoint.lon}, lat {viewpoint.lat} is not on a data cell: {reason}"
        )
