"""Partitioning that builds tiles in the same tasks that write them.

A *tile range* is the section of the Z-order curve stored in one catalog file. A tile's input is usually much smaller
than the tile itself, so the input is partitioned by tile range and the finished tiles are written without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, shiftright

from terrafold.functions import grid
from terrafold.functions.grid import TILE_KEYS, TILE_BYTES
from terrafold.session import task_count
from terrafold.tasks import Output, Record, Rows, map_groups

# A partition directory holds at most 4^PARTITION_BITS tile ranges.
PARTITION_BITS = 3


def get_tile_range_bits(spark: SparkSession) -> int:
    """Return `bits` such that a tile range has 4^bits tiles: from 64 on one machine to 1,024 on a large cluster."""
    num_tasks = task_count(spark)
    return 3 + (num_tasks > 256) + (num_tasks > 2048)


def map_in_tile_ranges(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Record, Rows], Output],
    schema: str,
    tile_count: int = 0,
) -> DataFrame:
    """Apply `func` to each group like `map_groups`, to build about `tile_count` tiles.

    `keys` must include the tile keys and are kept in the output. Each tile range is built in a single task, and
    the ranges of one partition directory are spread across different tasks.
    """
    spark = df.sparkSession
    num_tasks = task_count(spark, tile_count * TILE_BYTES)
    range_id = shiftright(
        coalesce(grid.z_index(), lit(0)), 2 * get_tile_range_bits(spark)
    )
    directory_hash = F.hash(
        *(key for key in keys if key not in TILE_KEYS),
        shiftright(range_id, 2 * PARTITION_BITS),
    )
    partitioned = df.withColumn(
        "task", pmod(directory_hash + range_id, lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "task")
    return map_groups(partitioned, ["task", *keys], func, schema, keep=keys, light=True)
