"""Tests for the quality classifier, evaluated on held-out documents."""

import math

import numpy as np
import pytest

from blotter.llm.quality_model import (
    NUM_FEATURES,
    Ftrl,
    score_quality,
    train_quality_model,
)
from blotter.operators.frames import local_frame
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

# Deliberate corruptions used to generate low-quality test examples.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "$$$ ".join(words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(words[:4] * 20),
)


def text_of(doc_id):
    text = generate_text(doc_id, 80)
    return text if doc_id % 3 else TEXT_CORRUPTIONS[doc_id % 4](split_words(text))


def labels(spark, rows=()):
    return local_frame(spark, "doc_id bigint, label int", rows)


@pytest.fixture(scope="module")
def weights(spark):
    docs_df = documents(
        spark,
        *map(text_of, range(240)),
        {"doc_id": 1, "text": None},
        {"doc_id": None, "text": "x"},
    )
    valid_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]
    edge_case_labels = [*valid_labels[:9], (None, 1), (1, None), (999, 0)]
    return train_quality_model(
        with_conflicting_columns(docs_df, "label"),
        labels(spark, valid_labels + edge_case_labels),
        sample_size=200,
    )


def test_model_classifies_held_out_documents_and_is_sparse(spark, weights):
    held_out_df = documents(
        spark,
        *({"doc_id": doc_id, "text": text_of(doc_id)} for doc_id in range(1000, 1120)),
    )
    scores = collect_sorted(score_quality(held_out_df, weights), "doc_id", "score")
    assert all((score >= 0.5) == (doc_id % 3 > 0) for doc_id, score in scores)
    assert 0 < np.count_nonzero(weights) < NUM_FEATURES / 20


def test_scores_edge_case_long_and_duplicate_texts(spark, weights):
    corrupted_tail_text = (
        f"{generate_text(1, 2000)} {' | '.join(split_words(generate_text(2, 100_000)))}"
    )
    docs_df = with_conflicting_columns(
        documents(spark, *EDGE_CASE_TEXTS, corrupted_tail_text, corrupted_tail_text),
        "score",
    )
    scores = [
        score
        for _, score in collect_sorted(
            score_quality(docs_df, weights), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[-1] == scores[-2] < 0.5


def test_empty_training_set_yields_score_of_one_half(spark):
    weights = train_quality_model(documents(spark), labels(spark))
    assert collect_sorted(
        score_quality(documents(spark, "text"), weights), "score"
    ) == [(0.5,)]
    assert score_quality(documents(spark), weights).isEmpty()


def test_ftrl_without_regularization_matches_adagrad():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = squared_gradient_sum = 0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.0, 0)]:
        ftrl.update(state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.5 / (1 + math.sqrt(squared_gradient_sum)) * gradient
        assert ftrl.weights(state) == pytest.approx([weight])
