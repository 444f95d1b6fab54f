"""Strict JSON parsing and validation."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    when,
)

from blotter.operators.frames import computed_once

_STRING_PATTERN = r'"[^"\\]*(?:"|(?:\\.[^"\\]*)++")'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Integers, and decimals short enough to round-trip through a double with their text unchanged.
_LOSSLESS_NUMBER_PATTERN = (
    r"(?:-?(?:[1-9]\d{0,6}|0(?!\.000))\.(?:\d{0,7}[1-9]|0)|-?[1-9]\d*+|0)(?![\d.eE])"
)

# Anchored at the end of the previous match: text to leave unchanged (group 1), then the next lossy number (group 2).
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}[:,]?|[^"\d-]+|{_LOSSLESS_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*:)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Randomly generated so that input documents cannot spoof it.
_SENTINEL = f"x{uuid.uuid4().hex[:12]}"


def protect_number_literals(json_text: Column) -> Column:
    """Escape JSON number literals so `as_written` can restore their original text after they are parsed as strings.

    Spark parses fractional numbers as doubles, so the epoch timestamp ``1700000000000.0`` would become the
    unparseable ``1.7E12``. Affected numbers are prefixed with a sentinel and quoted.
    """
    return regexp_replace(json_text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')


def as_written(value: Column) -> Column:
    """Undo `protect_number_literals` in a parsed string holding either a number or nested JSON."""
    return when(
        value.contains(_SENTINEL),
        regexp_replace(value, f'"?{_SENTINEL}([^"]+)"?', "$1"),
    ).otherwise(value)


def with_parsed_json(df: DataFrame, json_text: Column, sql_type: str) -> DataFrame:
    """Parse `json_text` into a `content` column, which is null unless the text is exactly one valid `sql_type` value."""
    envelope = col("envelope")
    return (
        computed_once(df, {"envelope": _parse_in_envelope(json_text, sql_type)})
        .withColumn(
            "content",
            when(_is_valid_envelope(envelope), envelope[_SENTINEL]["content"]),
        )
        .drop("envelope")
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value, ignoring surrounding whitespace."""
    return coalesce(_is_valid_envelope(_parse_in_envelope(text, "string")), lit(False))


def _parse_in_envelope(json_text: Column, sql_type: str) -> Column:
    """Parse the text as the first field of a two-field wrapper object.

    On its own, `from_json` returns partial results and ignores anything after the first value. Inside the wrapper,
    trailing content is detectable because it makes the object malformed, adds a field or cuts off the second field.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":{{"content":'), json_text, lit(f',"{_SENTINEL}":null}}}}')
    )
    return from_json(
        wrapped_json,
        f"{_SENTINEL} map<string, {sql_type}>, rejected string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope["rejected"].isNull() & (
        map_keys(envelope[_SENTINEL]) == lit(["content", _SENTINEL])
    )
