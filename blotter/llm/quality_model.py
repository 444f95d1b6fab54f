"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader.

The optimizer is FTRL-Proximal (McMahan et al., 2013). Each feature has its own learning rate, and the L1 penalty
leaves most weights at exactly zero, so a score is a dot product of two sparse vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, xxhash64

from blotter.llm import ragged
from blotter.llm.columns import sanitize_text, broadcast_model, with_analysis
from blotter.llm.texts import TokenizedTexts, string_hashes
from blotter.llm.training import shard_count, sigmoid, train
from blotter.storage.scratch import checkpoint_measured

FEATURE_BITS = 18

# Two features are not hashed: the intercept and the count of repeated bigrams within a text.
_INTERCEPT = 1 << FEATURE_BITS
_REPEATED_PAIR = (1 << FEATURE_BITS) + 1
NUM_FEATURES = (1 << FEATURE_BITS) + 2


@dataclass(frozen=True)
class SparseVectors:
    """One sparse vector per text, stored as flat `indices` and `values` arrays with per-text entry `counts`."""

    indices: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SparseVectors:
        """Extract hashed unigrams and bigrams of both words and word shapes ("Hello," and "World," share a shape).

        Each value is the square root of the feature's relative frequency, so scores are independent of text length.
        """
        words = TokenizedTexts.of(texts)
        word_hashes = string_hashes(words.vocabulary)
        shape_hashes = _shape_hashes(words.vocabulary)
        bigrams, bigram_counts = words.ngrams(2, word_hashes)
        ngrams = [
            (bigrams, bigram_counts),
            words.ngrams(1, word_hashes),
            words.ngrams(1, shape_hashes),
            words.ngrams(2, shape_hashes),
        ]
        row_offsets = (
            np.arange(len(texts), dtype=np.min_scalar_type(len(texts) * NUM_FEATURES))
            * NUM_FEATURES
        )
        keys = [
            np.repeat(row_offsets, n)
            + (hashes >> np.uint64(64 - FEATURE_BITS)).astype(row_offsets.dtype)
            for hashes, n in ngrams
        ]
        keys += [
            row_offsets + _INTERCEPT,
            np.repeat(
                row_offsets + _REPEATED_PAIR, _count_duplicates(bigrams, bigram_counts)
            ),
        ]
        sorted_keys = np.sort(np.concatenate(keys))
        starts, occurrences = ragged.runs(sorted_keys)
        row_ids, indices = np.divmod(sorted_keys[starts], NUM_FEATURES)
        values = np.where(
            indices == _INTERCEPT,
            1,
            np.sqrt(occurrences / np.maximum(words.counts, 1)[row_ids]),
        )
        return cls(
            indices, values, np.bincount(row_ids.astype(np.intp), minlength=len(texts))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with `weights`."""
        return ragged.row_sums(weights[self.indices] * self.values, self.counts)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state array has two rows: adjusted gradient sums and squared gradient sums."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.02

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        gradient_sums, squared_sums = state
        thresholded = np.clip(gradient_sums, -self.l1, self.l1) - gradient_sums
        return thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` in place for the active features of one example."""
        active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        squared_sums = active_state[1] + gradient**2
        state[0, indices] = (
            active_state[0]
            + gradient
            - (np.sqrt(squared_sums) - np.sqrt(active_state[1])) / self.alpha * weights
        )
        state[1, indices] = squared_sums

    def learn(self, state: np.ndarray, examples: pa.RecordBatch) -> None:
        """Train sequentially on a batch of (`text`, `label`) rows."""
        vectors = SparseVectors.of(examples["text"].cast(pa.string()))
        for label, (start, end) in zip(
            examples["label"].to_pylist(), pairwise(ragged.offsets(vectors.counts))
        ):
            self.update(
                state, vectors.indices[start:end], vectors.values[start:end], label
            )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> np.ndarray:
    """Train on the full text of at most `sample_size` labeled documents and return one weight per feature.

    `labels` has columns `doc_id` and `label` (1 for good, 0 for bad) and is sampled by the hash of the id. Null ids
    and labels are ignored. For duplicate ids, labels are averaged and the lexicographically largest text is used.
    With no training examples all weights are 0, so every text scores 0.5.
    """
    sampled_labels, metrics = checkpoint_measured(
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size),
        examples=count("*"),
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(sanitize_text(), "label")
    )
    state = np.zeros((2, NUM_FEATURES), np.float32)
    return ftrl.weights(
        train(examples, shard_count(metrics["examples"]), state, ftrl.learn, epochs)
    )


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `score`, the probability that the full `text` is good. Null or blank texts get the intercept-only score."""
    broadcast_weights = broadcast_model(docs, weights)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": sigmoid(SparseVectors.of(texts).dot(broadcast_weights.value))}

    return with_analysis(docs, "score double", score_batch)


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its case, length bucket and pattern of non-letters, with digit runs collapsed to 0."""
    has_non_alpha = pc.invert(pc.utf8_is_alpha(vocabulary))
    patterns = pc.replace_substring_regex(
        vocabulary.filter(has_non_alpha), r"[\p{L}\p{M}]+", "a"
    ).dictionary_encode()
    shapes = np.zeros(len(vocabulary), np.uint64)
    pattern_hashes = string_hashes(
        pc.replace_substring_regex(patterns.dictionary, r"\p{N}+", "0")
    )
    shapes[has_non_alpha.to_numpy(False)] = pattern_hashes[patterns.indices.to_numpy()]
    case = pc.utf8_is_lower(vocabulary).to_numpy(False) + 2 * pc.utf8_is_upper(
        vocabulary
    ).to_numpy(False)
    length_bucket = np.frexp(pc.utf8_length(vocabulary).to_numpy())[1]
    return ragged.mix64(shapes + (4 * length_bucket + case + 1).astype(np.uint64))


def _count_duplicates(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the duplicate values in each row, excluding first occurrences."""
    return counts - ragged.sorted_sets(hashes, counts)[1]
