"""Atomic commits for folders of Parquet files.

Data is always written to new folders and becomes visible once a versioned JSON manifest references it.
Readers never see partial output from an interrupted job, and jobs never need to clean up earlier files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrafold import storage


class Manifest:
    """Snapshot of a folder's state, as of when it was opened or last committed through this instance."""

    def __init__(self, spark: SparkSession, folder: str, initial_state: dict):
        self._spark = spark
        self._folder = f"{folder}/manifest"
        versions = storage.list_child_names(spark, self._folder)
        self.version = int(versions[-1].removesuffix(".json")) if versions else 0
        self.state = (
            json.loads(storage.read_file(spark, self._path(self.version)))
            if versions
            else initial_state
        )

    def commit(self, **changes) -> None:
        """Commit the next version. Raises FileExistsError if a concurrent writer has already committed it."""
        state = {**self.state, **changes}
        storage.create_file(
            self._spark,
            self._path(self.version + 1),
            json.dumps(state, indent=1).encode(),
        )
        self.version, self.state = self.version + 1, state

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).selectExpr(*columns).where("false")


class AppendOnlyTable:
    """A Parquet table with atomic appends.

    The manifest stores the `schema` and partition columns (`partitions`), so readers need not specify them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        partitions: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = storage.qualify_path(spark, folder)
        initial_state = {
            "schema": schema,
            "partitions": list(partitions),
            "parts": {},
            "last_batch": -1,
        }
        self._manifest = Manifest(spark, self._folder, initial_state)
        self._own = storage.FolderManager(spark)
        self._schema = self._manifest.state["schema"]
        if self._schema is None:
            raise FileNotFoundError(f"there is no table in {folder}")

    @property
    def parts(self) -> list[str]:
        """The committed data folders, oldest first."""
        return [f"{self._folder}/{part}" for part in self._manifest.state["parts"]]

    def create(self) -> None:
        """Create an empty, readable table if nothing has been committed yet."""
        if not self._manifest.version:
            self._manifest.commit()

    @property
    def last_batch(self) -> int:
        """The ID of the last appended micro-batch, or -1 if there is none."""
        return self._manifest.state["last_batch"]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read all committed rows, or only those in the given `parts`."""
        parts = self.parts if parts is None else parts
        if not parts:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, write string").option(
            "basePath", f"{self._folder}/data"
        )
        return reader.parquet(*parts).drop("write")

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append rows and record their micro-batch ID in the same commit."""
        parts = self._manifest.state["parts"] | {self._write(df): 1}
        self._manifest.commit(parts=parts, last_batch=max(self.last_batch, batch_id))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit_parts({self._write(df): 1})

    def compact(
        self,
        max_parts: int,
        sort_cols: Sequence[Column | str],
        deduplicate: Callable = lambda df: df,
    ) -> None:
        """Merge the newest folders, sorted by `sort_cols`, while more than `max_parts` have the same append count.

        This tiered compaction keeps both folder count and write amplification logarithmic in the number of appends.
        `deduplicate` may drop rows that are superseded by other rows in the same merge.
        """
        while True:
            parts = list(self._manifest.state["parts"].items())
            older = parts[: -max_parts - 1]
            append_counts = [count for _, count in parts[-max_parts - 1 :]]
            if len(append_counts) <= max_parts or len(set(append_counts)) > 1:
                return
            keys = [*self._manifest.state["partitions"], *sort_cols]
            df = (
                deduplicate(self.read(self.parts[len(older) :]))
                .repartitionByRange(*keys)
                .sortWithinPartitions(*keys)
            )
            self._commit_parts(dict(older) | {self._write(df): sum(append_counts)})

    def _commit_parts(self, parts: dict[str, int]) -> None:
        previous_parts = self.parts
        self._manifest.commit(parts=parts)
        for folder in set(previous_parts) - set(self.parts):
            self._own.release(folder)

    def _write(self, df: DataFrame) -> str:
        folder = self._own.new(f"{self._folder}/data/write=")
        df.to(StructType.fromDDL(self._schema)).write.parquet(
            folder, partitionBy=self._manifest.state["partitions"]
        )
        return folder.removeprefix(f"{self._folder}/")


def to_schema_string(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def write_report(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in `folder` with `df`, and read it back."""
    table = AppendOnlyTable(df.sparkSession, folder, to_schema_string(df))
    table.replace(df)
    return table.read()
