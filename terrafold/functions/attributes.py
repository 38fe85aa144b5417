"""Strict parsing of a layer's JSON attributes. Invalid input parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    json_object_keys,
    lit,
    md5,
    named_struct,
    size,
    sort_array,
    to_json,
    when,
)

_BOUNDS_SCHEMA = (
    "bounds: struct<col_min: long, row_min: long, col_max: long, row_max: long>"
)
_BUCKETS_SCHEMA = "buckets: array<struct<value: double, count: long>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def metadata_bounds(text: Column) -> Column:
    """Parse a metadata attribute into a struct of col_min, row_min, col_max, row_max; null unless all are integers."""
    bounds = _parse_attribute(text, _BOUNDS_SCHEMA)["bounds"]
    coords = array(
        *(bounds[name] for name in ("col_min", "row_min", "col_max", "row_max"))
    )
    return when(forall(coords, lambda coord: coord.isNotNull()), bounds)


def histogram_buckets(text: Column) -> Column:
    """Parse a histogram attribute into (value, count) buckets sorted by value; null if empty or any is invalid."""
    buckets = _parse_attribute(text, _BUCKETS_SCHEMA)["buckets"]
    all_valid = forall(
        buckets, lambda bucket: bucket["value"].isNotNull() & (bucket["count"] > 0)
    )
    return when(all_valid & (size(buckets) > 0), sort_array(buckets))


def histogram_json(buckets: Column | str = "buckets") -> Column:
    """Serialize buckets as a JSON histogram attribute."""
    return to_json(named_struct(lit("buckets"), buckets))


def _parse_attribute(text: Column, schema: str) -> Column:
    # from_json stops after the first value. Wrapped in a JSON envelope, trailing text causes a parse error or a third
    # key. The input cannot close the envelope early and pass validation, since it cannot contain its own digest.
    digest = md5(text)
    envelope = concat(lit('{"value": '), text, lit(', "digest": "'), digest, lit('"}'))
    parsed = from_json(
        envelope, f"value struct<{schema}>, digest string", _STRICT_JSON_OPTIONS
    )
    return when(
        (parsed["digest"] == digest) & (size(json_object_keys(envelope)) == 2),
        parsed["value"],
    )
