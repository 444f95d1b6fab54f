"""Tests for pattern-based and randomness-based secret detection. All keys and passwords are synthetic."""

import hashlib
import random
import re
import statistics

import pytest

from blotter.llm.queries import document_secrets
from blotter.llm.randomness import (
    ENCODINGS,
    RandomnessScores,
    benjamini_hochberg,
    infer_encoding,
)
from blotter.llm.secret_scan import find_secrets, redact_secrets
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountBalanceByIdentifier",
    "MAX_RETRY_COUNT_PER_REQUEST",
    "com/articles/2024/05/how-to-bake-bread",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "00000000000000000000ffff",
    "--------------------------------",
]


def key(encoding, length, seed=0):
    return "".join(
        random.Random(f"{encoding}{seed}").choices(
            "".join(ENCODINGS[encoding]), k=length
        )
    )


def known_shapes(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, *texts):
    scanned_df = find_secrets(
        with_conflicting_columns(documents(spark, *texts), "secrets")
    )
    return [
        list(map(tuple, row.secrets))
        for row in scanned_df.orderBy("doc_id").select("secrets").collect()
    ]


def test_pattern_detection_matches_python_reference(spark):
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d" * 2,
        "😀",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefgh",
        *[f"{generate_text(1, 400_000)} passwd='{'ab' * 16}'"] * 2,
    ]

    actual = [
        [span for span in spans if span[0] != "random"] for spans in scan(spark, *texts)
    ]
    assert actual == list(map(known_shapes, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_reported_assignment_span_starts_at_keyword(spark, run_on):
    expected = {
        f"😀 token = '{'0a' * 16}'": (1, 0, 1, "assign:2:43,hex:11:43"),
        'my_API_KEY": AKIAAAAABBBBCCCC': (1, 1, 0, "assign:3:29,access:13:29"),
        "password=1234567 Passwd:12345678": (1, 0, 0, "assign:17:32"),
        None: (0, 0, 0, ""),
    }
    report_df = run_on(document_secrets, documents=documents(spark, *expected))
    assert collect_sorted(
        report_df, "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
    ) == [
        (doc_id, *row, hashlib.sha256(row[-1].encode()).hexdigest())
        for doc_id, row in enumerate(expected.values())
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_scores_of_random_keys_are_standard_normal(encoding):
    assert infer_encoding(key(encoding, 400)) == encoding
    results = [RandomnessScores.of(key(encoding, 200, seed)) for seed in range(300)]
    for metric in ("uniformity", "runs", "correlation"):
        scores = [getattr(result, metric) for result in results]
        assert abs(statistics.mean(scores)) < 0.25
        assert 0.8 < statistics.stdev(scores) < 1.25


def test_detects_standalone_keys_and_ignores_non_secrets(spark):
    keys = [
        key(encoding, 40, seed)
        for encoding in ("upper hex", "base32", "base62", "base64")
        for seed in range(25)
    ]
    *key_spans, non_secret_spans = scan(
        spark,
        *(f"é {secret}, {NON_SECRETS[0]}" for secret in keys),
        " ".join(NON_SECRETS),
    )
    assert sum(spans == [("random", 2, 42)] for spans in key_spans) >= 97
    assert non_secret_spans == []


def test_significance_depends_on_key_length_and_candidate_count():
    short_key_p_values, long_key_p_values = (
        [
            RandomnessScores.of(key("base62", length, seed)).p_ordinary
            for seed in range(50)
        ]
        for length in (20, 60)
    )
    assert (
        statistics.median(long_key_p_values)
        < statistics.median(short_key_p_values) / 100
    )
    assert benjamini_hochberg([0.04], 0.05) == [True]
    assert benjamini_hochberg([0.04, 0.9], 0.05) == [False, False]
    assert benjamini_hochberg([0.03, 0.9, 0.032, 0.02], 0.05) == [
        True,
        False,
        True,
        True,
    ]


def test_redaction_merges_overlapping_spans(spark):
    docs_df = documents(
        spark, f"😀 token = '{key('hex', 40)}' and {key('base62', 48)}.", None, "clean"
    )
    redacted_df = redact_secrets(find_secrets(docs_df))
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (0, "😀 token = '[SECRET]' and [SECRET]."),
        (1, None),
        (2, "clean"),
    ]


def test_empty_input_returns_no_secrets(spark):
    assert scan(spark) == []
