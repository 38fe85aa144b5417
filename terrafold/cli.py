"""Command-line interface with one subcommand per job. `python -m terrafold --help` lists them."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrafold import queries
from terrafold.functions.grid import BASE_ZOOM
from terrafold.operators.lookouts import DEFAULT_HEIGHT_M
from terrafold.operators.tiles import select_level
from terrafold.plans.chain import run_pipeline
from terrafold.plans.count import count_delivery
from terrafold.plans.export import export_geotiffs
from terrafold.plans.ingest import DEM_LAYER, add_delivery, ingest_delivery
from terrafold.plans.point_store import PointStore
from terrafold.plans.point_tables import label_delivery, load_delivery, train_classifier
from terrafold.plans.publish import base_levels, publish_layers, resume_publication
from terrafold.plans.serve import seed_cache, serve_requests, stale_images
from terrafold.plans.update import merge_patches
from terrafold.plans.viewshed import (
    DEFAULT_VIEWPOINT,
    VIEWSHED_LAYER,
    Viewpoint,
    publish_viewshed,
)
from terrafold.session import build_session
from terrafold.sources.catalog import Catalog
from terrafold.sources.ramps import default_ramps
from terrafold.sources.tables import enforce_schema
from terrafold.streaming import deliveries, elevation, progress, traffic
from terrafold.streaming.inbox import FileArrivals, read_inbox

Command = Callable[[SparkSession, Namespace], None]

POLL_SECONDS = 30
_OPTIONS = {
    "--input": {"required": True, "help": "the folder or table to read"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--catalog": {"required": True, "help": "the catalog folder"},
    "--state": {
        "required": True,
        "help": "the folder for the stream's progress and tables",
    },
    "--rejects": {"help": "a folder in which to list what is rejected"},
    "--ramps": {"help": "a color_ramps table (default: the built-in ramps)"},
    "--dem-layer": {
        "default": DEM_LAYER,
        "help": "the elevation layer (default: %(default)s)",
    },
    "--viewshed-layer": {
        "default": VIEWSHED_LAYER,
        "help": "the viewshed layer (default: %(default)s)",
    },
    "--base-zoom": {
        "type": int,
        "default": BASE_ZOOM,
        "help": "the finest zoom (default: %(default)s)",
    },
    "--replace": {"action": "store_true", "help": "replace the layer if it exists"},
    "--viewpoint": {
        "type": float,
        "nargs": 2,
        "action": "append",
        "metavar": ("LON", "LAT"),
        "help": "repeatable",
    },
    "--height": {
        "type": float,
        "default": DEFAULT_HEIGHT_M,
        "help": "eye height in metres (default: %(default)s)",
    },
    "--zoom": {"type": int, "help": "only this zoom (default: all)"},
    "--once": {
        "action": "store_true",
        "help": "stop when everything that has arrived is processed",
    },
    "--model": {"required": True, "help": "the folder of the point classifier"},
    "--products": {
        "help": "a new folder for the layers, files and lists that the query writes"
    },
    "layer": {"help": "the name of a layer"},
    "name": {"help": "the name of a query, as listed by `queries`"},
}
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `_OPTIONS` keys, using its name and docstring in the CLI."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("--input", "--rejects")
def count(spark: SparkSession, args: Namespace) -> None:
    """Count the points in a folder of LAS files."""
    totals = count_delivery(spark, args.input, args.rejects).first()
    print(
        f"{totals.num_points} points in {totals.files_read} files; {totals.files_rejected} files rejected"
    )


@_register_command("--input", "--catalog", "--dem-layer", "--base-zoom", "--replace")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Triangulate a folder of LAS files into an elevation layer at all zoom levels."""
    catalog = Catalog(spark, args.catalog)
    ingest_delivery(args.input, catalog, args.dem_layer, args.base_zoom, args.replace)
    _report_obsolete_folders(catalog)


@_register_command("--input", "--catalog", "--dem-layer")
def add(spark: SparkSession, args: Namespace) -> None:
    """Incrementally add a folder of LAS files to an ingested layer, retriangulating only the affected area."""
    written_levels = add_delivery(
        args.input, Catalog(spark, args.catalog), args.dem_layer
    )
    print(f"{sum(sum(level.parts.values()) for level in written_levels)} tiles written")


@_register_command(
    "--catalog",
    "--viewpoint",
    "--height",
    "--dem-layer",
    "--viewshed-layer",
    "--base-zoom",
    "--rejects",
)
def viewshed(spark: SparkSession, args: Namespace) -> None:
    """Publish the viewshed of the given viewpoints, replacing the existing one."""
    catalog = Catalog(spark, args.catalog)
    publish_viewshed(
        catalog,
        _parse_viewpoints(args),
        args.dem_layer,
        args.viewshed_layer,
        args.base_zoom,
        args.rejects,
    )
    _report_obsolete_folders(catalog)


@_register_command("--input", "--catalog", "--viewpoint", "--height")
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run count, ingest and viewshed in order; a restart skips a finished ingest."""
    _report_obsolete_folders(
        run_pipeline(spark, args.input, args.catalog, _parse_viewpoints(args))
    )


@_register_command("--input", "--catalog", "--replace")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every layer of a raster_tiles table at all zoom levels, in one step."""
    catalog = Catalog(spark, args.catalog)
    publish_layers(
        catalog, base_levels(_table(spark, args.input, "raster_tiles")), args.replace
    )
    _report_obsolete_folders(catalog)


@_register_command("layer", "--input", "--catalog", "--base-zoom")
def resume(spark: SparkSession, args: Namespace) -> None:
    """Publish one layer of a raster_tiles table one zoom level at a time, resuming where a previous run stopped."""
    catalog = Catalog(spark, args.catalog)
    tiles = select_level(
        _table(spark, args.input, "raster_tiles"), args.layer, args.base_zoom
    )
    run_number = 1 + max(
        (level.run or 0 for level in catalog.levels(args.layer)), default=0
    )
    print(
        "wrote zooms:",
        *resume_publication(catalog, tiles, args.layer, args.base_zoom, run_number),
    )
    _report_obsolete_folders(catalog)


@_register_command("--input", "--catalog", "--output", "--ramps")
def serve(spark: SparkSession, args: Namespace) -> None:
    """Render the tiles requested in a tile_requests table, as layer/zoom/column/row.png."""
    requests = _table(spark, args.input, "tile_requests")
    images = serve_requests(
        Catalog(spark, args.catalog),
        requests,
        _load_color_ramps(spark, args),
        args.output,
    )
    print(f"{images.count()} images written")


@_register_command("--catalog", "--output", "--ramps")
def seed(spark: SparkSession, args: Namespace) -> None:
    """Render every tile of every layer, as layer/zoom/column/row.png, and list stale images."""
    catalog = Catalog(spark, args.catalog)
    images = seed_cache(
        catalog.scan(),
        catalog.attributes(),
        _load_color_ramps(spark, args),
        args.output,
    )
    print(f"{images.count()} images written")
    for image in stale_images(images, args.output).toLocalIterator():
        print(f"out of date: {image.path}")


@_register_command("--catalog", "--output", "--zoom")
def export(spark: SparkSession, args: Namespace) -> None:
    """Mosaic every layer into GeoTIFF sheets, as layer/zoom/<column>_<row>.tif."""
    catalog = Catalog(spark, args.catalog)
    print(
        f"{export_geotiffs(catalog.scan(catalog.levels(zoom=args.zoom)), args.output).count()} sheets written"
    )


@_register_command("--catalog")
def layers(spark: SparkSession, args: Namespace) -> None:
    """List the layers in a catalog and their zoom levels."""
    catalog = Catalog(spark, args.catalog)
    for name in catalog.layer_names():
        print(f"{name}: zooms", *(level.zoom for level in catalog.levels(name)))


@_register_command("layer", "--catalog", "--zoom")
def delete(spark: SparkSession, args: Namespace) -> None:
    """Drop a layer, or one zoom level, with its attributes. Its files stay on disk, and `obsolete` lists them."""
    catalog = Catalog(spark, args.catalog)
    print(
        "dropped from the catalog"
        if catalog.delete(args.layer, args.zoom)
        else "nothing to drop"
    )
    _report_obsolete_folders(catalog)


@_register_command("layer", "--catalog")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a layer fragmented by repeated updates."""
    catalog = Catalog(spark, args.catalog)
    catalog.compact(args.layer)
    _report_obsolete_folders(catalog)


@_register_command("--catalog")
def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the catalog no longer uses. They can be removed while no job is running."""
    for folder in Catalog(spark, args.catalog).obsolete_folders():
        print(folder)


@_register_command("--input", "--catalog", "--dem-layer")
def patch(spark: SparkSession, args: Namespace) -> None:
    """Merge a dem_patches table into an elevation layer, rewriting only the affected tiles."""
    merge_patches(
        Catalog(spark, args.catalog),
        _table(spark, args.input, "dem_patches"),
        args.dem_layer,
    )


@_register_command("--input", "--output")
def load_points(spark: SparkSession, args: Namespace) -> None:
    """Add a lidar_points table to a spatially ordered point store."""
    PointStore(spark, args.output).load(spark.read.parquet(args.input))


@_register_command("--input", "--output")
def load_las(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of LAS files (point formats 0 to 10) into one table in Web Mercator."""
    print(f"{load_delivery(spark, args.input, args.output).count()} points written")


@_register_command("--input", "--model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a ground, vegetation and building classifier on a lidar_points table, and save it."""
    train_classifier(_table(spark, args.input, "lidar_points"), args.model)


@_register_command("--model", "--input", "--output")
def label(spark: SparkSession, args: Namespace) -> None:
    """Label the points in a folder of LAS files with a saved classifier."""
    print(
        f"{label_delivery(spark, args.model, args.input, args.output).count()} points written"
    )


@_register_command("--input", "--state", "--once")
def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Count points per day as LAS files arrive in a folder."""
    arrivals = FileArrivals(spark, args.input, f"{args.state}/arrivals")
    _await_streams(
        deliveries.start(arrivals.stream(), args.state), args.once, arrivals.poll
    )


@_register_command("--input", "--state", "--once")
def watch_progress(spark: SparkSession, args: Namespace) -> None:
    """Count points per tile and flight day as lidar_points files arrive in a folder."""
    _await_streams(
        progress.start(read_inbox(spark, args.input, "lidar_points"), args.state),
        args.once,
    )


@_register_command("--input", "--state", "--catalog", "--dem-layer", "--once")
def watch_points(spark: SparkSession, args: Namespace) -> None:
    """Update a triangulated layer as lidar_points files arrive in a folder."""
    points = read_inbox(spark, args.input, "lidar_points")
    catalog = Catalog(spark, args.catalog)
    _await_streams(
        elevation.start_from_points(points, catalog, args.dem_layer, args.state),
        args.once,
    )


@_register_command("--input", "--state", "--catalog", "--dem-layer", "--once")
def watch_patches(spark: SparkSession, args: Namespace) -> None:
    """Apply dem_patches files to a layer as they arrive in a folder."""
    patches = read_inbox(spark, args.input, "dem_patches")
    catalog = Catalog(spark, args.catalog)
    _await_streams(
        elevation.start_from_patches(patches, catalog, args.dem_layer, args.state),
        args.once,
    )


@_register_command("--input", "--state", "--catalog", "--once")
def watch_requests(spark: SparkSession, args: Namespace) -> None:
    """Count hourly hits and misses as tile_requests files arrive in a folder."""
    requests = read_inbox(spark, args.input, "tile_requests")
    tiles = Catalog(spark, args.catalog).scan()
    _await_streams(traffic.start(requests, tiles, args.state), args.once)


@_register_command("name", "--input", "--output", "--products")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of tables, and write its result as Parquet."""
    queries_by_name = available_queries()
    if args.name not in queries_by_name:
        raise LookupError(
            f"there is no query {args.name!r}; `terrafold queries` lists them"
        )
    query_fn = queries_by_name[args.name]
    query_kwargs = (
        {"output_dir": args.products}
        if "output_dir" in inspect.signature(query_fn).parameters
        else {}
    )
    query_fn(spark, args.input, **query_kwargs).write.parquet(args.output)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules in `terrafold.queries`, keyed by name."""
    names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name not in queries.HELPER_MODULES
    )
    return {
        name: query_fn
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}") for name in names
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in available_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"terrafold {args.command}"),
            args,
        )
    except (OSError, LookupError, ValueError) as error:
        print(f"terrafold {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "terrafold", description="Lidar, elevation layers and viewsheds on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made analyses.")
    return parser


def _table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), table_name)


def _load_color_ramps(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        _table(spark, args.ramps, "color_ramps") if args.ramps else default_ramps(spark)
    )


def _parse_viewpoints(args: Namespace) -> list[Viewpoint]:
    positions = args.viewpoint or [(DEFAULT_VIEWPOINT.lon, DEFAULT_VIEWPOINT.lat)]
    return [Viewpoint(lon, lat, args.height) for lon, lat in positions]


def _report_obsolete_folders(catalog: Catalog) -> None:
    if folders := catalog.obsolete_folders():
        print(
            f"{len(folders)} unused folders of earlier runs stay on disk; `terrafold obsolete` lists them"
        )


def _await_streams(
    streams: Sequence[StreamingQuery],
    once: bool,
    poll: Callable[[], None] = lambda: None,
) -> None:
    """Block until any stream terminates or, with `once`, until all available input is processed. Failures propagate.

    `poll` checks for input that the streams cannot discover themselves. It runs at startup and every `POLL_SECONDS`.
    """
    try:
        poll()
        if once:
            for stream in streams:
                stream.processAllAvailable()
        else:
            while not any(stream.awaitTermination(timeout=1) for stream in streams):
                time.sleep(POLL_SECONDS)
                poll()
    finally:
        for stream in streams:
            stream.stop()
