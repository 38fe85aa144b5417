"""Detect credentials in text using regex rules and sliding-window Shannon entropy over long tokens.

The scan is a single Column expression of built-in functions. It needs no shuffle and supports streaming DataFrames.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from terrafold.llm import spans
from terrafold.llm.expressions import bind, text_or_empty

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "entropy")
ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}+"
MIN_ACCESS_KEY_CHARS = 20
LONG_HEX_PATTERN = "[0-9a-f]{24,}+"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used to encode secrets. It must not contain whitespace.

    A candidate is a run of at least `window` alphabet characters that contains a match for every pattern in `needs`,
    which excludes words, numbers and narrower classes. It is a secret if any window's entropy is at least `min_bits`.
    """

    alphabet: str
    needs: tuple[str, ...]
    min_bits: float
    window: int = 20

    @property
    def pattern(self) -> str:
        """A regex matching a maximal run of at least `window` alphabet characters."""
        char_ranges = "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}"
            for first, last in _code_ranges(self.alphabet)
        )
        return f"[{char_ranges}]{{{self.window},}}+"


# Each threshold is about 2.5 standard deviations below the mean entropy of 20 random characters.
HEXADECIMAL = CharacterClass(string.hexdigits, ("[0-9]", "[A-Fa-f]"), 2.9)
BASE36 = CharacterClass(string.digits + string.ascii_uppercase, ("[0-9]", "[G-Z]"), 3.4)
BASE64 = CharacterClass(
    string.digits + string.ascii_letters + "+/_-", ("[g-z]", "[0-9]|[a-z][A-Z]"), 3.7
)
CHARACTER_CLASSES = (HEXADECIMAL, BASE36, BASE64)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress high-entropy false positives, matched against the candidate or its preceding text.

    A candidate is also allowed if words make up more than `max_word_share` of it, as in identifiers and paths.
    """

    values: tuple[str, ...] = (
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        "(?i)example|sample|dummy|placeholder|changeme|redacted|xxxxx",
        "(?i)abcdefgh|01234567|12345678|qwertyui",
        "^sha(256|384|512)-",
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(commit|revision|checksum|digest|etag|md5|sha-?\d+)(sum)?\W{1,4}$",
        ";base64,$",
        "ssh-(rsa|ed25519) $",
    )
    max_word_share: float = 0.75

    def allows(self, match: Column) -> Column:
        """Return whether a match from `spans.matches` is allowlisted."""
        value = match["value"]
        non_word_chars = regexp_replace(
            value, "[A-Z]?[a-z]{3,}+(?![0-9]+[a-z])|[_/-]", ""
        )
        is_allowed = length(non_word_chars) < (1 - self.max_word_share) * length(value)
        for field, patterns in (("value", self.values), ("before", self.contexts)):
            for pattern in patterns:
                is_allowed |= match[field].rlike(pattern)
        return is_allowed


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: AllowList = AllowList(),
) -> DataFrame:
    """Return each row's doc_id, its `spans` (see `secret_spans`) and its `redacted` text.

    Null text is treated as empty and has no spans. Texts are scanned in full, in roughly linear time. Rows are
    scanned independently: duplicates and rows with a null doc_id are preserved, and empty input gives empty output.
    """
    spans_df = documents.select(
        "doc_id", "text", secret_spans(text_or_empty(), classes, allow).alias("spans")
    )
    return spans_df.select(
        "doc_id", "spans", spans.redact(text_or_empty(), col("spans")).alias("redacted")
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: AllowList = AllowList(),
) -> Column:
    """Return the sorted spans of the secrets in a text.

    The rule-based kinds `assign`, `access` and `hex` score 1 and are never suppressed. An `entropy` span covers a
    whole candidate that is not allowlisted, and its score is the maximum window entropy in bits per character.
    """
    assignments = F.filter(
        spans.matches(text, ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 1))
        >= MIN_ASSIGNED_CHARS,
    )
    token_spans = concat(
        transform(
            spans.matches(text, ACCESS_KEY_PATTERN),
            lambda match: spans.span(match, "access"),
        ),
        transform(
            spans.matches(text, LONG_HEX_PATTERN),
            lambda match: spans.span(match, "hex"),
        ),
        *(_find_high_entropy_spans(text, char_class, allow) for char_class in classes),
    )
    # Most texts have no run long enough to be a token, so a single regex pre-check skips all the token scans for them.
    min_token_length = min(
        [MIN_ACCESS_KEY_CHARS, *(char_class.window for char_class in classes)]
    )
    token_spans = when(
        text.rlike(rf"(?<!\S)\S{{{min_token_length}}}"), token_spans
    ).otherwise(array())
    assignment_spans = transform(assignments, lambda match: spans.span(match, "assign"))
    assignment_spans = when(
        text.contains("=") | text.contains(":"), assignment_spans
    ).otherwise(array())
    return spans.sort_spans(concat(assignment_spans, token_spans), KINDS)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters of a string.

    With character counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Each step changes only the
    counts of the incoming and outgoing characters, so the sum is updated incrementally rather than recomputed.
    """
    entropy_terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit(
        [next_term - term for term, next_term in zip(entropy_terms, entropy_terms[1:])]
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = transform(
            state["counts"],
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        decrement = coalesce(
            get(term_deltas, get(state["counts"], outgoing) - 1), lit(0.0)
        )
        increment = get(
            term_deltas,
            get(state["counts"], incoming) - (incoming == outgoing).cast("int"),
        )
        total = state["total"] - decrement + increment
        return build_state(
            counts, total, when(step["full"], least(state["least"], total))
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            outgoing = coalesce(get(symbols, i - window), lit(-1))
            return struct(
                symbol.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window - 1).alias("full"),
            )

        return transform(symbols, build_step)

    symbol_indices = transform(
        split(value, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    initial_state = build_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
    )
    return aggregate(
        bind(symbol_indices, build_steps),
        initial_state,
        slide_window,
        lambda state: math.log2(window) - state["least"] / window,
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow: AllowList
) -> Column:
    def is_candidate(match: Column) -> Column:
        has_required_patterns = lit(True)
        for pattern in char_class.needs:
            has_required_patterns &= match["value"].rlike(pattern)
        return has_required_patterns & ~allow.allows(match)

    def score_match(match: Column) -> Column:
        return spans.span(
            match,
            "entropy",
            peak_entropy(match["value"], char_class.alphabet, char_class.window),
        )

    scored_spans = transform(
        F.filter(spans.matches(text, char_class.pattern), is_candidate), score_match
    )
    return F.filter(scored_spans, lambda s: s["score"] >= char_class.min_bits)


def _code_ranges(alphabet: str) -> list[tuple[int, int]]:
    codes = set(map(ord, alphabet))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    return list(
        zip(range_starts, sorted(code for code in codes if code + 1 not in codes))
    )
