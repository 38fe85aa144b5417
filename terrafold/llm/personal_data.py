"""Detect personal data (PII) using weak supervision.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts the vote
combinations across the corpus, and expectation-maximisation estimates each labeler's accuracy from those counts.
The resulting soft labels train a naive Bayes span classifier on word and shape features, so it generalises to
spans that no labeler covers. The classifier is a Column expression: all text processing uses built-in functions,
and only counts are shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    exists,
    exp,
    explode,
    from_json,
    get,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from terrafold.llm import personal_rules as rules
from terrafold.llm import spans
from terrafold.llm.expressions import text_or_empty
from terrafold.llm.weak_supervision import (
    LabelModel,
    fit_label_model,
    log_odds,
    compute_feature_weights,
)
from terrafold.session import materialize

MIN_SCORE = 0.6
FEATURE_BUCKETS = 4096
# Features are strongly correlated with each other and with the votes, so their weights are discounted.
FEATURE_DISCOUNT = 0.5


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes span classifier holding labeler names, a label model and hashed feature weights per PII kind."""

    labelers: list[str]
    model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> SpanClassifier:
        """Fit on a DataFrame's `candidates` column, scanning it twice. Falls back to the priors if there are none.

        At most 384 vote combinations and `FEATURE_BUCKETS` features per kind are collected to the driver.
        """
        exploded = df.select(explode("candidates").alias("one")).withColumn(
            "kind", _kind_index(col("one"))
        )
        labelers = exploded.select("one.votes.*").columns
        counts = _collect_as_array(
            exploded.groupBy("kind", "one.votes")
            .count()
            .select("kind", "count", "votes.*")
        )
        model = fit_label_model(
            counts[:, 2:], counts[:, :1] == np.arange(len(rules.KINDS)), counts[:, 1]
        )

        with_votes = exploded.where(
            " OR ".join(f"one.votes.{labeler} != 0" for labeler in labelers)
        )
        soft_label = _chance(_voted_log_odds(labelers, model, col("one")))
        features_df = with_votes.select(
            "kind", soft_label.alias("chance"), explode("one.traits").alias("trait")
        )
        sums = _collect_as_array(
            features_df.groupBy("kind", "trait").agg(F.sum("chance"), count("*"))
        )
        feature_stats = np.zeros((2, len(rules.KINDS), FEATURE_BUCKETS))
        feature_stats[:, sums[:, 0].astype(int), sums[:, 1].astype(int)] = sums[:, 2:].T
        return cls(
            labelers, model, FEATURE_DISCOUNT * compute_feature_weights(*feature_stats)
        )

    @property
    def reliabilities(self) -> dict[str, float]:
        """Estimated accuracy of each labeler when it does not abstain."""
        return dict(zip(self.labelers, self.model.accuracies.tolist()))

    def score(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        # Spark parses this JSON once during query planning; one literal per weight would be much slower.
        weights = from_json(
            lit(json.dumps(self.weights.round(3).ravel().tolist())), "array<double>"
        )
        offset = _kind_index(candidate) * FEATURE_BUCKETS
        vote_log_odds = _voted_log_odds(self.labelers, self.model, candidate)
        feature_weights = transform(
            candidate["traits"], lambda bucket: get(weights, offset + bucket)
        )
        return _chance(
            aggregate(feature_weights, vote_log_odds, lambda acc, weight: acc + weight)
        )

    def select(self, candidate_spans: Column, min_score: float = MIN_SCORE) -> Column:
        """Return the sorted spans scoring at least `min_score`. Well-formed high-confidence matches score 1."""

        def score_span(candidate: Column) -> Column:
            is_rule_based = candidate["kind"].isin(*rules.HIGH_CONFIDENCE_KINDS)
            score = when(~is_rule_based, self.score(candidate)).when(
                candidate["votes"]["regex_format"] > 0, 1.0
            )
            return spans.span(candidate, candidate["kind"], score)

        accepted = F.filter(
            transform(candidate_spans, score_span),
            lambda span: span["score"] >= min_score,
        )
        return spans.sort_spans(accepted, rules.KINDS)


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the doc_id and sorted PII `spans` of each row. The texts are scanned once.

    Well-formed email, ip, card and phone matches are always reported, and malformed ones never are. The
    classifier adds names, addresses, dates of birth, account, social security and local phone numbers, and
    obfuscated email addresses. Spans of different kinds may overlap.

    Null texts are treated as empty and have no spans; long texts are scanned in full. Duplicate rows and rows
    with a null doc_id all contribute votes and appear in the output. Empty input yields empty output.
    """
    candidates_df = materialize(
        documents.select("doc_id", candidates(text_or_empty()).alias("candidates"))
    )
    pii_spans = SpanClassifier.fit(candidates_df).select(col("candidates"), min_score)
    return candidates_df.select("doc_id", pii_spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace the spans `find_personal_data` detects with placeholders such as `[EMAIL]`. Null texts stay null.

    The texts are scanned twice, once to train and once to redact, and are neither materialized nor shuffled.
    """
    candidate_spans = candidates(text_or_empty())
    classifier = SpanClassifier.fit(
        materialize(documents.select(candidate_spans.alias("candidates")))
    )
    return documents.withColumn(
        "text", spans.redact(col("text"), classifier.select(candidate_spans, min_score))
    )


def candidates(text: Column) -> Column:
    """Extract candidate PII spans, each with start, end, kind, labeler `votes` and hashed features (`traits`)."""

    def find_matches(kind: str, pattern: str, *substrings: str) -> Column:
        matches = transform(
            spans.matches(text, pattern),
            lambda match: match.withField("kind", lit(kind)),
        )
        # Every match contains one of the substrings, so this cheap prefilter skips the regex for most texts.
        may_match = exists(
            lit(list(substrings or [""])), lambda substring: text.contains(substring)
        )
        return when(may_match, matches).otherwise(array())

    def build_candidate(match: Column) -> Column:
        votes = rules.votes(match["kind"], match["value"], match["before"])
        features = enumerate(rules.traits(match["value"], match["before"]))
        hashed = array(
            *(
                pmod(F.hash(lit(i), feature), lit(FEATURE_BUCKETS))
                for i, feature in features
            )
        )
        span_fields = {name: match[name] for name in ("start", "end", "kind")}
        return _struct({**span_fields, "votes": _struct(votes), "traits": hashed})

    patterns = rules.HIGH_CONFIDENCE_PATTERNS
    all_matches = concat(
        find_matches("email", patterns["email"], "@"),
        find_matches("ip", patterns["ip"]),
        find_matches("card", patterns["card"]),
        find_matches("phone", patterns["phone"], "+"),
        find_matches(
            "mailbox",
            rules.OBFUSCATED_EMAIL_PATTERN,
            "[at",
            "(at",
            "[dot",
            "(dot",
            " dot ",
        ),
        _find_ambiguous_matches(text),
    )
    return transform(all_matches, build_candidate)


def _find_ambiguous_matches(text: Column) -> Column:
    """Match all ambiguous patterns in a single pass, skipping international phone numbers."""

    def with_kind(match: Column) -> Column:
        cases = (
            when(match["value"].rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in patterns.items()
        )
        return match.withField("kind", coalesce(*cases, lit("name")))

    patterns = rules.AMBIGUOUS_PATTERNS
    combined_pattern = "|".join(
        [rules.HIGH_CONFIDENCE_PATTERNS["phone"], *patterns.values()]
    )
    matches = spans.matches(
        text,
        rf"(?=[\p{{Lu}}\d(+])(?<![\p{{L}}\d])(?:{combined_pattern})(?![\p{{L}}\d])",
    )
    return transform(
        F.filter(matches, lambda match: ~match["value"].startswith("+")), with_kind
    )


def _voted_log_odds(
    labelers: list[str], model: LabelModel, candidate: Column
) -> Column:
    prior = get(lit(log_odds(model.shares).tolist()), _kind_index(candidate))
    weights = log_odds(model.accuracies).tolist()
    return sum(
        (
            weight * candidate["votes"][labeler]
            for labeler, weight in zip(labelers, weights)
        ),
        prior,
    )


def _kind_index(candidate: Column) -> Column:
    return array_position(lit(list(rules.KINDS)), candidate["kind"]).cast("int") - 1


def _chance(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _collect_as_array(counts: DataFrame) -> np.ndarray:
    return np.array(sorted(counts.collect()), dtype=float).reshape(
        -1, len(counts.columns)
    )


def _struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
