"""Detect credentials in text using known patterns and statistical randomness tests."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    make_valid_utf8,
    transform,
)

from blotter.llm.columns import with_analysis
from blotter.llm.randomness import RandomnessScores, benjamini_hochberg

# Maps each kind of secret to (regex, minimum secret length). Each regex captures the secret in its only group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_SPANS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    min_length: int = 20,
    *,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add `secrets`, the (`kind`, `start`, `end`) span of each finding. Offsets are code points; `end` is exclusive.

    Each pattern in `SECRET_PATTERNS` yields leftmost, non-overlapping matches. An assignment's span covers only the
    assigned value, unless `whole_assignments` is set, in which case it runs from the keyword to the end of the value.

    In addition, each run of at least `min_length` key characters not fully covered by those spans is tested for
    randomness and reported as kind "random" if significant. `false_discovery_rate` is controlled per text, so a long
    text full of identifiers needs stronger evidence than a short one, and results never depend on other documents.

    Spans are sorted by start, then by kind in declaration order. A null or empty text has no spans.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    candidate_pattern = f"{_KEY_CHARACTER}{{{min_length},}}"
    span_group = 0 if whole_assignments else 1

    def scan_batch(texts: pa.Array) -> dict[str, list[list[Span]]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, min_secret_length) in SECRET_PATTERNS.items():
            for row, matches in _find_matches(texts, pattern):
                spans_by_row[row] += [
                    (kind, *match.span(span_group))
                    for match in matches
                    if len(match[1]) >= min_secret_length
                ]
        for row, matches in _find_matches(texts, candidate_pattern):
            spans_by_row[row] += _find_random_spans(
                matches, spans_by_row[row], false_discovery_rate
            )
        return {
            "secrets": [
                sorted(spans, key=lambda span: (span[1], _KINDS.index(span[0])))
                for spans in spans_by_row
            ]
        }

    return with_analysis(docs, _SPANS_SCHEMA, scan_batch)


def redact_secrets(scanned_df: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each `secrets` span in `text` with `placeholder`. Overlapping spans are merged into one placeholder."""

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                _redact_spans(text, text_spans, placeholder) if text_spans else text
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    return scanned_df.withColumn(
        "text", arrow_udf(redact, "string")(make_valid_utf8("text"), "secrets")
    )


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, list[re.Match]]]:
    """Yield (row index, matches) for each matching text. Prefilters with Arrow, which is much faster than `re`."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        if matches := list(re.finditer(pattern, texts[row].as_py(), re.ASCII)):
            yield row, matches


def _find_random_spans(
    candidates: list[re.Match], known_spans: list[Span], false_discovery_rate: float
) -> list[Span]:
    covered_mask = bytearray(len(candidates[0].string))
    for _, start, end in known_spans:
        covered_mask[start:end] = b"\1" * (end - start)
    uncovered = [
        match for match in candidates if covered_mask.find(0, *match.span()) >= 0
    ]
    decisions = benjamini_hochberg(
        [RandomnessScores.of(match[0]).p_ordinary for match in uncovered],
        false_discovery_rate,
    )
    return [
        (RANDOM_KIND, *match.span())
        for match, is_key in zip(uncovered, decisions, strict=True)
        if is_key
    ]


def _redact_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], placeholder]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
