"""String cleaning, normalization, escaping and formatting."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_number,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    trim,
    upper,
    when,
)

# Agencies pad values with regular and non-breaking spaces.
PADDING = " \u00a0"

# All whitespace characters, as the body of a regex character class that works the same in Java and Python.
WHITE_SPACE = (
    r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)

WORD_PATTERN = r"[\p{L}\p{N}]+"
CASE_NUMBER_PUNCTUATION = f"[#{WHITE_SPACE}-]"

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def unpadded(text: Column) -> Column:
    """Trim leading and trailing padding."""
    return btrim(text, lit(PADDING))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return when(text != "", text).otherwise(default)


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(text.substr(1, 1)), lower(substr(text, lit(2))))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def case_key(case_number: Column) -> Column:
    """Normalize a case number for matching: uppercase it and remove hash signs, hyphens and whitespace."""
    return regexp_replace(upper(case_number), CASE_NUMBER_PUNCTUATION, "")


def case_key_from_input(user_input: str) -> str:
    """Apply the `case_key` normalization to a user-supplied string."""
    return re.sub(CASE_NUMBER_PUNCTUATION, "", user_input.upper())


def search_terms(query: str) -> list[str]:
    """Split a search query on whitespace into lowercase terms."""
    return re.findall(f"[^{WHITE_SPACE}]+", query.lower())


def address_key(address: Column) -> Column:
    """Normalize an address for matching: uppercase it, then collapse and trim whitespace."""
    return trim(regexp_replace(upper(address), r"[ \t\r\n]+", " "))


def html_escaped(text: Column) -> Column:
    """Escape text for use in HTML or SVG elements and attributes."""
    for character, entity in HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def format_template(template: str, **fields: Column) -> Column:
    """Fill a template's ``{name}`` placeholders with column values, returning null if any value is null."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts += (
            [lit(literal), fields[field_name].cast("string")]
            if field_name
            else [lit(literal)]
        )
    return concat(*parts)


def format_thousands(number: Column) -> Column:
    """Format a number as a rounded integer with thousands separators, or ``n/a`` if null."""
    return coalesce(format_number(number, 0), lit("n/a"))


def counted(count: Column, noun: str) -> Column:
    """Format a count with a singular or plural noun, like ``1 incident`` or ``1,234 incidents``."""
    return concat(
        format_thousands(count), when(count == 1, f" {noun}").otherwise(f" {noun}s")
    )


def signed_percent(percent: Column) -> Column:
    """Format a percent change like ``+4.2%`` or ``-0.5%``, or ``n/a`` if null."""
    sign = when(percent > 0, "+").otherwise("")
    return coalesce(concat(sign, format_number(percent, 1), lit("%")), lit("n/a"))
