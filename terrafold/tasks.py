"""Run numpy functions on rows and groups of a DataFrame, with Arrow carrying the data.

A task function yields dictionaries from column name to values. Values are an array with one entry per
output row, or a scalar that is repeated. For an array column they are a list of arrays, or a single
array for a single row. A column that is left out repeats the input row or group key, else it is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrafold.session import ship_package, task_count

Record = SimpleNamespace
Output = Iterable[Mapping[str, Any]]


class Rows:
    """Rows handed to a task: index by name for a numpy column, or iterate for one record per row."""

    def __init__(self, table: pa.Table):
        self._table = table

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        """A column; the arrays of an array column come joined end to end."""
        column = self._table.column(name).combine_chunks()
        return (column.flatten() if pa.types.is_list(column.type) else column).to_numpy(
            zero_copy_only=False
        )

    def where(self, chosen: np.ndarray) -> Rows:
        """The rows for which a mask is true."""
        return Rows(self._table.filter(chosen))

    def __iter__(self) -> Iterator[Record]:
        names = self._table.column_names
        for batch in self._table.to_batches():
            for values in zip(*map(_row_values, batch.columns)):
                yield Record(**dict(zip(names, values)))


def map_rows(
    frame: DataFrame,
    task: Callable[[Record], Output],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run `task` on each row, without a shuffle. Meant for heavy rows such as tiles or file ranges."""
    result, arrow_schema = _prepare_output_schemas(frame, schema, keep)

    def run(batches):
        for batch in batches:
            for row in Rows(pa.Table.from_batches([batch])):
                yield from _to_batches(task(row), row, arrow_schema)

    return frame.mapInArrow(run, result)


def map_partitions(
    frame: DataFrame, task: Callable[[Iterator[Record]], Output], schema: str
) -> DataFrame:
    """Run `task` on the rows of each partition, which it gets one by one and in order, without a shuffle."""
    result, arrow_schema = _prepare_output_schemas(frame, schema, ())

    def run(batches):
        rows = (
            row for batch in batches for row in Rows(pa.Table.from_batches([batch]))
        )
        yield from _to_batches(task(rows), Record(), arrow_schema)

    return frame.mapInArrow(run, result)


def summarize_arrays(
    frame: DataFrame, column: str, task: Callable[[np.ndarray], dict], schema: str
) -> Column:
    """A struct of what `task` says about each array of a column. The arrays stay in the JVM, and do not come back."""
    result, arrow_schema = _prepare_output_schemas(frame, schema, ())

    def run(arrays):
        return pa.array(
            [task(values) for values in _row_values(arrays)], pa.struct(arrow_schema)
        )

    return arrow_udf(run, result)(column)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    task: Callable[[Record, Rows], Output],
    schema: str,
    keep: Sequence[str] = (),
    light: bool = False,
    size: int = 0,
) -> DataFrame:
    """Run `task` on each group; the caller bounds the group size. `light` work may share few tasks.

    Other work is `spread` according to its `size`.
    """
    result, arrow_schema = _prepare_output_schemas(frame, schema, keep)

    def run(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        named = _key_to_record(keys, key)
        yield from _to_batches(
            task(named, Rows(pa.Table.from_batches(batches))), named, arrow_schema
        )

    return (
        (frame if light else spread(frame, keys, size))
        .groupBy(*keys)
        .applyInArrow(run, result)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    task: Callable[[Record, Rows, Rows], Output],
    schema: str,
    keep: Sequence[str] = (),
    left_is_spread: bool = False,
    size: int = 0,
) -> DataFrame:
    """Run `task` on the rows that two frames hold for each key; either side may be empty.

    A `left` that was `spread` by the same keys and then cached need not be shuffled again. `size` is of both sides.
    """
    result, arrow_schema = _prepare_output_schemas(left, schema, keep)
    # Equal keys of different integer types would hash to different tasks.
    right = right.withColumns(
        {key: right[key].cast(left.schema[key].dataType) for key in keys}
    )

    def run(key, left_rows, right_rows):
        named = _key_to_record(keys, key)
        output = task(named, Rows(left_rows), Rows(right_rows))
        return pa.Table.from_batches(
            _to_batches(output, named, arrow_schema), arrow_schema
        )

    left = left if left_is_spread else spread(left, keys, size)
    return (
        left.groupBy(*keys)
        .cogroup(spread(right, keys, size).groupBy(*keys))
        .applyInArrow(run, result)
    )


def spread(frame: DataFrame, keys: Sequence[str], size: int = 0) -> DataFrame:
    """The frame dealt by its keys over as many tasks as heavy computation on `size` bytes needs."""
    # Fresh column identities keep two sides with a common ancestor apart.
    return frame.toDF(*frame.columns).repartition(
        task_count(frame.sparkSession, size), *keys
    )


def _prepare_output_schemas(
    frame: DataFrame, schema: str, keep: Sequence[str]
) -> tuple[StructType, pa.Schema]:
    ship_package(frame.sparkSession)
    kept = [f"`{name}` {frame.schema[name].dataType.simpleString()}" for name in keep]
    result = StructType.fromDDL(", ".join([*kept, schema]))
    return result, to_arrow_schema(result)


def _key_to_record(names: Sequence[str], key: Sequence[pa.Scalar]) -> Record:
    return Record(**{name: value.as_py() for name, value in zip(names, key)})


def _row_values(column: pa.Array) -> Iterable:
    if pa.types.is_binary(column.type):
        # These may be whole files, so they are copied out of the batch one at a time.
        return (value.as_py() for value in column)
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    ends = column.offsets.to_pylist()
    present = column.is_valid().to_pylist()
    return [
        values[start:end] if valid else None
        for start, end, valid in zip(ends, ends[1:], present)
    ]


def _to_batches(
    output: Output, defaults: Record, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fields = list(zip(schema.names, schema.types))
    for given in output:
        columns = [
            _to_arrow(given.get(name, getattr(defaults, name, None)), kind)
            for name, kind in fields
        ]
        length = next(
            (len(column) for column in columns if isinstance(column, pa.Array)), 1
        )
        if length:
            arrays = [
                column if isinstance(column, pa.Array) else pa.repeat(column, length)
                for column in columns
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow(values: Any, kind: pa.DataType) -> pa.Array | pa.Scalar:
    if not isinstance(values, (np.ndarray, list)):
        return pa.scalar(values, kind)
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    rows = values if isinstance(values, list) else [values]
    ends = np.cumsum([0, *(row.size for row in rows)], dtype=np.int32)
    flat = np.concatenate([row.ravel() for row in rows]) if rows else []
    return pa.ListArray.from_arrays(ends, pa.array(flat, kind.value_type), kind)
