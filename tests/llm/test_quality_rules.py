"""Tests for the base counts against a Python reference, and for the divergence rule on clean and corrupted texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from blotter.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    learn_references,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        {"text": generate_text(seed, 200, lang), "lang": lang}
        for lang in ("aa", "dd")
        for seed in range(30)
    ]
    edge_case_rows = [
        {"text": generate_text(0, 2000), "lang": None},
        {"text": "too few words", "lang": "rare"},
        {"lang": "blank"},
    ]
    return learn_references(documents(spark, *rows, *edge_case_rows).repartition(3))


def test_base_counts_match_python_reference(spark):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a", "A", "é#", "<>", " ", " ", "\n", "\r"], k=size))
        for size in range(0, 400, 5)
    ]
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:25] + ["x"] * 26,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        *map(" ".join, boundary_cases),
        generate_text(1, 400_000),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, *texts), "n_words", "KEPT"), []
    )

    expected = [
        (doc_id, *counts, not counts[-1])
        for doc_id, counts in enumerate(map(base_counts, texts))
    ]
    assert collect_sorted(result_df, "doc_id", *BASE_COLUMNS, "kept") == expected


def test_keeps_clean_texts_of_varying_length_and_rejects_corrupted_texts(
    spark, references
):
    clean_samples = [
        (generate_text(seed, n_words, lang), lang)
        for lang in ("aa", "dd")
        for seed, n_words in enumerate([50, 80, 5000], 50)
    ]
    words = split_words(generate_text(99, 300))
    # These texts are deliberately corrupted for the test.
    corrupted_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 5),
    ]
    result_df = apply_quality_rules(
        documents(spark, *(text for text, _ in clean_samples), *corrupted_texts),
        references,
    )

    actual = collect_sorted(result_df, "doc_id", "base_failed", "kept", "nearest_lang")
    assert [reference.language for reference in references] == ["aa", "dd"]
    assert [row[1:] for row in actual[: len(clean_samples)]] == [
        (False, True, lang) for _, lang in clean_samples
    ]
    assert [row[1:3] for row in actual[len(clean_samples) :]] == [(False, False)] * len(
        corrupted_texts
    )


def test_references_count_every_document(spark):
    docs_df = documents(spark, *["The cat, the"] * 3, "THE 7").repartition(4)
    (reference,) = learn_references(docs_df, common_words=2, min_words=1)
    assert reference.word_shares * 11 == pytest.approx([7, 3, 1])
    assert reference.class_shares * 45 == pytest.approx([24, 6, 0, 1, 3, 0, 0, 11])


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [0, 4, 4]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(0.5)])


def test_handles_blank_texts_and_empty_input(spark, references):
    result_df = apply_quality_rules(documents(spark, None, " "), references)
    assert (
        collect_sorted(result_df, "kept", "nearest_lang", "class_distance")
        == [(False, None, None)] * 2
    )
    assert learn_references(documents(spark)) == []
    assert apply_quality_rules(documents(spark), references).isEmpty()
