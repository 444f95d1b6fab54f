"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. For each bit, a logistic classifier on hashed character n-grams separates the languages
with a 1 from those with a 0. A text is assigned the language whose codeword is nearest to the predicted bits, which
tolerates a few bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): each bit is weighted by how
confidently it disagrees and by its classifier's training accuracy for that language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from blotter.llm import ragged
from blotter.llm.columns import (
    collect_at_most,
    sanitize_text,
    broadcast_model,
    with_analysis,
)
from blotter.llm.texts import TokenizedTexts, code_points
from blotter.llm.training import shard_count, sigmoid, train
from blotter.operators.frames import local_frame
from blotter.operators.ranking import top_n_per_group

UNDETERMINED = "und"

MIN_SCORE_MARGIN = 0.2
MAX_LANGUAGES = 1000
FEATURE_BITS = 17
LONGEST_NGRAM = 4

_EXHAUSTIVE_CODE_LANGUAGES = 5
_RANDOM_CODES_TRIED = 100

# Training texts are split into snippets, cycling through these word counts, so the model also handles short texts.
_SNIPPET_WORDS = np.array([1, 2, 3, 5, 8, 16, 48])
_BATCH_SNIPPETS = 512
_LEARNING_RATE = 0.5
_SAMPLE_BUCKETS = 10


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `codewords` (+1 or -1) and `reliability` have shape (languages, bits); `weights` has shape (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of bit margins against every language's codeword."""
        loss_if_one = np.logaddexp(0, -margins)
        loss_if_zero = np.logaddexp(0, margins)
        is_one = self.codewords > 0
        return (
            loss_if_one @ (self.reliability * is_one).T
            + loss_if_zero @ (self.reliability * ~is_one).T
        )

    def predict(self, texts: pa.Array, min_lead: float) -> dict[str, np.ndarray]:
        """Compute the prediction columns added by `identify_languages`."""
        features = _WordFeatures.of(words := TokenizedTexts.of(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False) & bool(
            self.languages
        )
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            # Codewords differ in about half their bits, so twice the loss difference approximates a log odds ratio.
            losses = 2 * self.losses(
                features.margins(self.weights, words.codes, words.counts)
            )
            odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
            scores[has_letter, 2:] = (odds / odds.sum(axis=1, keepdims=True))[
                has_letter
            ]
        second_best, best = np.sort(scores)[:, -2:].T
        return {
            "lang_pred": np.array(
                [UNDETERMINED, UNDETERMINED, *self.languages], object
            )[scores.argmax(axis=1)],
            "score": best,
            "ambiguous": has_letter & (best - second_best < min_lead),
        }


def codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix of +1 and -1 values with one row per language.

    For a few languages, use an exhaustive code with one bit per split into two sets. Otherwise, generate several
    random codes of 10 * log2(num_languages) bits and pick the one with the largest minimum Hamming distance.
    """
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(num_languages)
    balanced = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced, axis=0) for _ in range(_RANDOM_CODES_TRIED))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def train_language_model(
    examples: DataFrame, sample_per_language: int = 1000, epochs: int = 2
) -> LanguageModel:
    """Train a classifier on at most `sample_per_language` distinct full texts per non-null `lang` value.

    Texts are sampled by hash, and rows without letters are excluded. With no usable examples, the model has no
    languages. Raises an error if there are more than `MAX_LANGUAGES` languages.
    """
    labeled = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(
        collect_at_most(labeled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = tuple(sorted(counts))
    codebook = codewords(len(languages))
    parameters = np.zeros(
        (2 * (1 << FEATURE_BITS) + len(languages), codebook.shape[1]), np.float32
    )
    if len(languages) > 1:
        sample = _sample_per_language(
            labeled,
            [(language, counts[language]) for language in languages],
            sample_per_language,
        )
        num_shards = shard_count(
            sum(min(count, sample_per_language) for count in counts.values())
        )
        parameters = train(
            sample,
            num_shards,
            parameters,
            lambda state, batch: _run_adagrad_steps(state, batch, codebook),
            epochs,
        )
    weights, _, correct_counts = _unpack_parameters(parameters)
    reliability = (correct_counts + 1.0) / (correct_counts + 1.0).sum(
        axis=1, keepdims=True
    )
    return LanguageModel(languages, codebook, reliability, weights.copy())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_SCORE_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns, based only on the full `text`.

    A text is ambiguous if its top two scores differ by less than `min_lead`. Exact ties are broken by language name.
    If the text is null or has no letters, or the model has no languages, the prediction is "und" with score 0 and
    is not marked ambiguous.
    """
    model_broadcast = broadcast_model(docs, model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_analysis(
        docs, schema, lambda texts: model_broadcast.value.predict(texts, min_lead)
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_SCORE_MARGIN
) -> DataFrame:
    """Drop undetermined and ambiguous rows and set `lang` to the prediction, leaving other columns unchanged."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model, min_lead
    )
    identified = predictions.filter("score > 0 AND NOT ambiguous")
    return identified.select(
        col("row").withField("lang", col("lang_pred")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _WordFeatures:
    """Hashed n-gram features of a vocabulary, stored as flattened feature `ids` and per-word `counts`."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> _WordFeatures:
        """Extract n-grams from each word's lowercased letters, padded with a boundary marker on each side."""
        letters = pc.utf8_lower(words.vocabulary)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(letters))
        cleaned = pc.replace_substring_regex(
            letters.filter(has_non_alpha), r"[^\p{L}\p{M}]+", ""
        )
        letters = pc.replace_with_mask(letters, has_non_alpha, cleaned)
        chars, lengths = code_points(pc.binary_join_element_wise("", letters, "", " "))
        remaining = np.repeat(
            np.where(lengths > 2, np.cumsum(lengths), 0), lengths
        ) - np.arange(len(chars))
        ngrams = np.empty((len(chars), LONGEST_NGRAM), np.int32)
        rolling_hash = np.zeros(len(chars), np.uint64)
        for offset in range(LONGEST_NGRAM):
            rolling_hash[: max(len(chars) - offset, 0)] += chars[offset:]
            rolling_hash *= ragged.GOLDEN_GAMMA
            ngrams[:, offset] = rolling_hash >> np.uint64(64 - FEATURE_BITS)
        return cls(
            ngrams[remaining[:, None] > np.arange(LONGEST_NGRAM)],
            ragged.row_sums(remaining.clip(0, LONGEST_NGRAM), lengths),
        )

    def take(self, word_ids: np.ndarray) -> _WordFeatures:
        """Select the features of the given words."""
        counts = self.counts[word_ids]
        return _WordFeatures(
            self.ids[
                ragged.concat_ranges(ragged.offsets(self.counts)[word_ids], counts)
            ],
            counts,
        )

    def scales(self, word_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return 1 / sqrt(n-gram count) per word sequence, so margins grow with the square root of that count."""
        return (
            1
            / np.sqrt(np.maximum(ragged.row_sums(self.counts[word_ids], counts), 1))[
                :, None
            ]
        )

    def margins(
        self, weights: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute each bit classifier's margin for word sequences whose lengths are given by `counts`."""
        totals = np.empty((len(counts), weights.shape[1]))
        for bit, bit_weights in enumerate(np.ascontiguousarray(weights.T)):
            totals[:, bit] = ragged.row_sums(
                ragged.row_sums(bit_weights.take(self.ids), self.counts).take(word_ids),
                counts,
            )
        return totals * self.scales(word_ids, counts)


def _sample_per_language(
    labeled: DataFrame, counts: list[tuple[str, int]], sample_size: int
) -> DataFrame:
    """Sample texts per language, prefiltering by hash to about twice `sample_size` to bound the rows ranked."""
    rates = [
        (language, label, 2 * sample_size / count)
        for label, (language, count) in enumerate(counts)
    ]
    num_buckets = _SAMPLE_BUCKETS if sample_size >= _SAMPLE_BUCKETS**2 else 1
    candidates = (
        labeled.select("lang", sanitize_text())
        .join(
            broadcast(
                local_frame(
                    labeled.sparkSession, "lang string, label int, rate double", rates
                )
            ),
            "lang",
        )
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
        .filter(col("draw") < col("rate") * 2.0**63)
        .select("text", "label", "draw", (col("draw") % num_buckets).alias("bucket"))
        .distinct()
    )
    return top_n_per_group(
        candidates, ["label", "bucket"], ["draw"], sample_size // num_buckets
    ).select("text", "label")


def _unpack_parameters(parameters: np.ndarray) -> list[np.ndarray]:
    """Return views of the weights, accumulated squared gradients and per-language correct prediction counts."""
    return np.split(parameters, [1 << FEATURE_BITS, 2 << FEATURE_BITS])


def _run_adagrad_steps(
    parameters: np.ndarray, examples: pa.RecordBatch, codebook: np.ndarray
) -> None:
    """Update all bit classifiers in place with AdaGrad on shuffled snippets, scoring each before training on it."""
    weights, squared_grads, correct_counts = _unpack_parameters(parameters)
    features = _WordFeatures.of(
        words := TokenizedTexts.of(examples["text"].cast(pa.string()))
    )
    doc_indices = ragged.owners(words.counts)
    positions = ragged.concat_ranges(0, words.counts)
    snippet_indices = np.searchsorted(
        np.cumsum(_SNIPPET_WORDS), positions % _SNIPPET_WORDS.sum(), "right"
    )
    starts, lengths = ragged.runs(doc_indices, snippet_indices)
    labels = examples["label"].to_numpy()[doc_indices[starts]]
    shuffled = np.random.default_rng(0).permutation(len(starts))
    for batch in np.array_split(
        shuffled, max(len(shuffled) // _BATCH_SNIPPETS, min(len(shuffled), 16), 1)
    ):
        vocab, word_ids = np.unique(
            words.codes[ragged.concat_ranges(starts[batch], lengths[batch])],
            return_inverse=True,
        )
        batch_features = features.take(vocab)
        targets = codebook[labels[batch]]
        margins = batch_features.margins(weights, word_ids, lengths[batch])
        np.add.at(correct_counts, labels[batch], margins * targets > 0)
        errors = (sigmoid(margins) - (targets > 0)) * batch_features.scales(
            word_ids, lengths[batch]
        )
        feature_ids, inverse = np.unique(batch_features.ids, return_inverse=True)
        for bit, error in enumerate(errors.T):
            word_grads = np.bincount(
                word_ids, np.repeat(error, lengths[batch]), len(vocab)
            )
            gradient = np.bincount(
                inverse, np.repeat(word_grads, batch_features.counts), len(feature_ids)
            )
            squared_grads[feature_ids, bit] += gradient**2
            weights[feature_ids, bit] -= (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_grads[feature_ids, bit] + 1e-2)
            )
