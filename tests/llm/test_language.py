"""Tests for language identification, evaluated on held-out texts."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.language import (
    LanguageModel,
    codewords,
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        {"text": generate_text(seed, 60, lang), "lang": lang}
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return documents(
        spark,
        *rows,
        *rows[:5],
        {"text": "no label", "lang": None},
        {"text": None, "lang": "no text"},
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, sample_per_language=30)


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 40])
def test_codewords_meet_minimum_hamming_distance(languages):
    codebook = codewords(languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codebook.shape[1] / 4


def test_decoding_corrects_single_bit_errors_and_weights_bits_by_reliability():
    codebook = codewords(4)
    uniform_model = LanguageModel(
        tuple(SYLLABLES), codebook, np.full(codebook.shape, 1 / 7), np.empty(0)
    )
    single_bit_errors = codebook[2] * (1 - 2 * np.eye(7))
    assert (uniform_model.losses(3 * single_bit_errors).argmin(axis=1) == 2).all()

    first_bit_model = LanguageModel(
        uniform_model.languages,
        codebook,
        np.tile(np.eye(7)[0], (4, 1)),
        uniform_model.weights,
    )
    assert first_bit_model.losses(3 * single_bit_errors)[0].argmin() != 2


@pytest.mark.parametrize(("words", "accuracy"), [(3, 0.95), (30, 1), (30_000, 1)])
def test_classifies_held_out_texts_case_insensitively(model, words, accuracy):
    seeds = range(100, 101 + 100 // words)
    lang_by_text = {
        generate_text(seed, words, lang).title(): lang
        for lang in SYLLABLES
        for seed in seeds
    }
    predictions = model.predict(pa.array(list(lang_by_text)), min_lead=0.2)
    assert np.mean(predictions["lang_pred"] == list(lang_by_text.values())) >= accuracy


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 2000, 'aa')} {generate_text(1, 8000, 'bb')}"
    assert model.predict(pa.array([text]), min_lead=0.2)["lang_pred"] == ["bb"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_ambiguous(
    spark, model
):
    texts = [
        None,
        "",
        "12 + 3 😀",
        "語",
        generate_text(200, 20, "cc"),
        generate_text(200, 20, "cc"),
    ]
    docs = with_conflicting_columns(documents(spark, *texts), "Score", "ambiguous")
    actual = collect_sorted(
        identify_languages(docs, model, min_lead=0.5),
        "doc_id",
        "lang_pred",
        "score",
        "ambiguous",
    )

    assert [row[1:] for row in actual[:3]] == [("und", 0, False)] * 3
    assert actual[3][3]
    assert actual[4][1:] == actual[5][1:] == ("cc", pytest.approx(1, abs=0.01), False)
    filtered_df = filter_identified_languages(docs, model, min_lead=0.5)
    assert (filtered_df.dtypes, collect_sorted(filtered_df, "doc_id", "lang")) == (
        docs.dtypes,
        [(4, "cc"), (5, "cc")],
    )


def test_training_does_not_depend_on_partitioning(examples, model):
    retrained = train_language_model(examples.repartition(5), sample_per_language=30)
    assert retrained.languages == model.languages == tuple(SYLLABLES)
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), (["word"], ("aa", 1))]
)
def test_handles_training_data_with_zero_or_one_language(spark, known, expected):
    model = train_language_model(documents(spark, *known))
    assert collect_sorted(
        identify_languages(documents(spark, "text"), model), "lang_pred", "score"
    ) == [expected]
    assert identify_languages(documents(spark), model).isEmpty()


def test_sharded_training_learns_many_languages_despite_heavily_duplicated_text(spark):
    def generate_sentence(lang_id, seed):
        alphabet = random.Random(lang_id).sample(string.ascii_lowercase, 26)
        return generate_text(seed, 20).translate(
            str.maketrans(string.ascii_lowercase, "".join(alphabet))
        )

    rows = [
        {"text": generate_sentence(lang_id, seed), "lang": str(lang_id)}
        for lang_id in range(12)
        for seed in range(90)
    ]
    model = train_language_model(documents(spark, *rows, *rows[:1] * 500), epochs=1)
    held_out = {
        generate_sentence(lang_id, seed): str(lang_id)
        for lang_id in range(12)
        for seed in range(100, 110)
    }
    assert model.predict(pa.array(list(held_out)), min_lead=0.2)[
        "lang_pred"
    ].tolist() == list(held_out.values())
