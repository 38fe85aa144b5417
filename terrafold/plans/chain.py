"""Job: count a delivery's points, ingest them, and compute the viewshed on the new layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from terrafold import storage
from terrafold.plans.count import count_delivery
from terrafold.plans.ingest import DEM_LAYER, ingest_delivery
from terrafold.plans.publish import require_absent
from terrafold.plans.viewshed import DEFAULT_VIEWPOINT, Viewpoint, publish_viewshed
from terrafold.sources.catalog import Catalog

DELIVERY_MARKER = "delivery"

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    input_folder: str,
    catalog_folder: str,
    viewpoints: Sequence[Viewpoint] = (DEFAULT_VIEWPOINT,),
) -> Catalog:
    """Run the count, ingest and viewshed stages in order. They share only the catalog folder; a failure stops the run.

    A restart skips the count and ingest stages if the catalog shows that they completed for this delivery.
    """
    catalog = Catalog(spark, catalog_folder)
    input_folder = storage.qualify_path(spark, input_folder)
    if catalog.mark(DELIVERY_MARKER, {}).get(
        "folder"
    ) == input_folder and catalog.exists(DEM_LAYER):
        log.info("%s is ingested already", input_folder)
    else:
        require_absent(catalog, DEM_LAYER)
        totals = count_delivery(spark, input_folder).first()
        catalog.commit(
            marks={DELIVERY_MARKER: {"folder": input_folder, **totals.asDict()}}
        )
        ingest_delivery(input_folder, Catalog(spark, catalog_folder))
    publish_viewshed(Catalog(spark, catalog_folder), viewpoints)
    return Catalog(spark, catalog_folder)
