"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Run it as `python corpus_pipeline.py --input tables/ --output mix/`. The input folder contains documents.parquet
and benchmark.parquet. Each stage reads the output of the previous one. Every stage handles null values, texts of any
length, duplicate rows and empty tables, and drops input columns that are not in the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from terrafold.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from terrafold.llm.decontamination import drop_contaminated
from terrafold.llm.exact_dedup import drop_exact_duplicates
from terrafold.llm.language import fit_language_model, filter_by_language
from terrafold.llm.mixing import Mix, cyclic_weights
from terrafold.llm.queries import SOURCE_WEIGHTS
from terrafold.llm.simhash import drop_near_duplicates
from terrafold.session import build_session, new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language with a probability above 0.5.

    The model is trained on documents with a language label. If there are none, only texts without letters are dropped.
    """
    return filter_by_language(docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, including identical rows, keeping one row with the lowest doc_id."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest doc_id per cluster of SimHash fingerprints."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts never match."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source weight up to the corpus word count, returning one row per sampled document and `epoch`.

    Texts without words are never sampled. Text is truncated at a source's word budget, so `n_chars` is recomputed.
    """
    mixed_df = Mix(
        docs.select(*DOCUMENT_COLUMNS), cyclic_weights(SOURCE_WEIGHTS)
    ).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the training mix.

    Each stage's output is written as Parquet under its name in `output_dir`, or in a new folder under
    `spark.checkpoint.dir`, and is read back by the next stage. Existing output is never overwritten.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--input", required=True, help="folder of tables")
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    mixed_df = run(build_session("corpus-pipeline"), args.input, args.output)
    print(f"{mixed_df.count()} rows in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
