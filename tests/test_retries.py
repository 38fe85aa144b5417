"""Task retries are idempotent: rerunning a task that failed midway, e.g. after executor loss, gives the same result."""

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from terrafold.operators.tiles import with_level
from terrafold.session import materialize_and_count
from terrafold.sources.catalog import Catalog
from terrafold.sources.files import write_files
from terrafold.sources.manifest import write_report
from tests.support import Raster, assert_same_tiles


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_retry_materializes_and_counts_each_row_once(spark):
    materialized_df, count = materialize_and_count(
        fail_first_attempt(spark.range(100, numPartitions=3))
    )
    assert count == materialized_df.count() == 100


def test_retry_does_not_duplicate_table_rows(spark, tmp_path):
    assert (
        write_report(
            fail_first_attempt(spark.range(100, numPartitions=3)), str(tmp_path)
        ).count()
        == 100
    )


def test_retry_writes_complete_files_and_leaves_no_temp_files(spark, tmp_path):
    files_df = spark.range(6, numPartitions=2).selectExpr(
        "id || '.txt' AS path", "binary(string(id)) AS content"
    )
    assert write_files(fail_first_attempt(files_df), str(tmp_path)).count() == 6
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        f"{n}.txt": str(n) for n in range(6)
    }


def test_retry_does_not_duplicate_catalog_tiles(spark, tmp_path):
    raster = Raster.of(np.ones((1, 700)))
    catalog = Catalog(spark, str(tmp_path))
    (level,) = catalog.write(
        with_level(fail_first_attempt(raster.frame(spark)), "dem", 18)
    )
    assert sum(level.parts.values()) == 3
    assert_same_tiles(catalog.read("dem", 18), raster)
