"""Predefined corpus jobs over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from terrafold.llm import spans
from terrafold.llm.corpus import in_fold, read_corpus_table, read_labels
from terrafold.llm.decontamination import flag_contaminated
from terrafold.llm.exact_dedup import find_exact_duplicates
from terrafold.llm.language import fit_language_model, identify_languages
from terrafold.llm.main_text import extract_main_text, fit_block_labeller
from terrafold.llm.mixing import Mix, cyclic_weights
from terrafold.llm.personal_data import find_personal_data
from terrafold.llm.personal_rules import HIGH_CONFIDENCE_KINDS
from terrafold.llm.quality import fit_quality_model, score_quality
from terrafold.llm.secret_scan import RULE_KINDS, find_secrets
from terrafold.llm.simhash import find_near_duplicates
from terrafold.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
DECISION_THRESHOLD = 0.7


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents held out from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the rule-based kinds."""
    return _span_report(
        find_personal_data(_read_documents(spark, data_dir)), HIGH_CONFIDENCE_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest for the rule-based kinds."""
    return _span_report(find_secrets(_read_documents(spark, data_dir)), RULE_KINDS)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a third of the labels held out from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _threshold_predictions(score_toxicity(documents, model), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text after whitespace normalisation, and flag each group's canonical document."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("identity")


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word quota for a data mix the size of the corpus, capped at three epochs."""
    return Mix(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).quotas()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, with a quarter of the labels held out from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        documents, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return _threshold_predictions(score_quality(documents, model), held_out)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _threshold_predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _span_report(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    all_spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(spans.filter_by_kind(all_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, rule_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )
