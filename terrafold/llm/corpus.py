"""Corpus table schemas and readers, with helpers for filtering and deduplicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from terrafold.operators.skew import broadcast_if_small, join_skewed
from terrafold.session import materialize_and_measure

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` using its schema in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read doc_id and `column`, aliased as `label`, from the labels table."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def in_fold(fold: int, fold_count: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `fold_count`, is `fold`. A null doc_id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def document_key() -> Column:
    """Build the composite key column `document`, which sorts by doc_id with nulls last.

    Rows with the same doc_id and text are copies of one document. The text hash only matters when different
    texts share a doc_id or have a null one.
    """
    is_null_id = isnull("doc_id").alias("anonymous")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("variant")).alias(
        "document"
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose key appears in the `document` column of `excluded`, preserving all columns."""
    keys = broadcast_if_small(excluded.select("document").distinct())
    return (
        _key_by_document(documents).join(keys, "document", "left_anti").select("row.*")
    )


def keep_canonical_documents(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for each canonical document chosen by `assign_canonical_documents`."""
    duplicates, metrics = materialize_and_measure(
        groups.selectExpr("document", "document = keeper AS kept", "copies").where(
            "NOT kept OR copies > 1"
        ),
        documents="count(*)",
        repeated="count_if(kept)",
    )
    keyed = _key_by_document(documents)
    result = keyed.join(
        broadcast_if_small(duplicates, metrics["documents"]), "document", "left_anti"
    )
    if metrics["repeated"]:
        repeated_keys = broadcast_if_small(
            duplicates.where("kept"), metrics["repeated"]
        )
        result = result.unionByName(
            keyed.join(repeated_keys, "document", "left_semi").dropDuplicates(
                ["document"]
            )
        )
    return result.select("row.*")


def assign_canonical_documents(members: DataFrame, group_key: str) -> DataFrame:
    """Add `keeper` (the smallest document key) and `group_size` (the row count) for each `group_key` group.

    `members` has one row per `document`, with its number of `copies`. Large groups are aggregated map-side
    before the shuffle, and the totals are joined back by broadcast if small enough, or otherwise with salting.
    """
    totals = members.groupBy(group_key).agg(
        F.min("document").alias("keeper"), F.sum("copies").alias("group_size")
    )
    joined = join_skewed(
        members,
        totals.where("group_size > 1"),
        [group_key],
        by=["document"],
        how="left",
    )
    return joined.withColumn("keeper", coalesce("keeper", "document")).fillna(
        {"group_size": 1}
    )


def explode_copies(groups: DataFrame) -> DataFrame:
    """Explode the output of `assign_canonical_documents` to a row per copy, adding `doc_id`, `keep_id` and `kept`."""
    copies = groups.withColumn("copy", explode(sequence(lit(1), "copies")))
    kept_expr = "document = keeper AND copy = 1 AS kept"
    return copies.selectExpr(
        "*", "document.doc_id", "keeper.doc_id AS keep_id", kept_expr
    )


def _key_by_document(documents: DataFrame) -> DataFrame:
    # Nest the caller's columns in a struct to avoid name collisions with internal columns.
    return documents.select(document_key(), struct("*").alias("row"))
