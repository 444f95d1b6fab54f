"""Unsupervised quality rules that compare texts with per-language reference distributions.

Each reference holds two corpus-wide histograms: character classes and the language's most common words.
Tables, all-caps text, symbol spam and keyword lists have a large Jensen-Shannon distance from every reference.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from blotter.llm import ragged
from blotter.llm.columns import collect_at_most, sanitize_text, with_analysis
from blotter.llm.texts import TokenizedTexts, chunks, code_points, string_hashes
from blotter.operators.ranking import top_n_per_group

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other letter",
    "digit",
    "punctuation",
    "symbol",
    "other",
    "word gap",
)
SYMBOLS = "#*$%&|<>"

# Each language's histograms are collected and broadcast, so exceeding this limit raises an error.
MAX_LANGUAGES = 1000

_CLASS_OF_CATEGORY = {
    "L": "other letter",
    "M": "other letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_EDGE_PUNCTUATION = ".,;:!?\"'()"
_WORD_GAP_INDEX = CHARACTER_CLASSES.index("word gap")
_COUNTING_CHUNK_BYTES = 8 << 20

_STATS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double
"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over `CHARACTER_CLASSES` and over `word_hashes`, with a final bin for other words."""

    language: str
    class_shares: np.ndarray
    word_hashes: np.ndarray
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality rules.

    A text with fewer than `min_words` words always fails because its histograms are uninformative. Longer texts
    are still subject to sampling noise, so each distance threshold is widened to allow for up to
    `noise_deviations` standard deviations of it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    noise_deviations: float = 3.0

    def allowed(
        self, max_distance: float, num_bins: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the distance threshold adjusted for sampling noise, whose divergence is chi-squared / (8 n ln 2)."""
        chi_squared = (
            num_bins - 1 + self.noise_deviations * math.sqrt(2 * (num_bins - 1))
        )
        return np.sqrt(
            max_distance**2
            + chi_squared / (8 * math.log(2) * np.maximum(sample_sizes, 1))
        )


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of `counts` and a reference distribution."""
    observed_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((observed_probs + reference_probs) / 2)
        - (_entropy(observed_probs) + _entropy(reference_probs)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def learn_references(
    docs: DataFrame, common_words: int = 24, min_words: int = 1000
) -> list[LanguageReference]:
    """Build a reference for each `lang` from its character class counts and its top `common_words` words.

    Words are lowercased and stripped of surrounding punctuation; ties are broken by the smaller hash. Rows with a
    null language and languages with fewer than `min_words` words are excluded.
    """
    counts_df = (
        docs.filter(col("lang").isNotNull())
        .select("lang", sanitize_text())
        .mapInArrow(
            _count_by_language, "lang string, is_word boolean, key bigint, count bigint"
        )
        .groupBy("lang", "is_word", "key")
        .agg(F.sum("count").alias("total"))
    )
    top_n = max(common_words, len(CHARACTER_CLASSES))
    top_counts_df = top_n_per_group(
        counts_df, ["lang", "is_word"], [desc("total"), "key"], top_n
    )
    class_counts, word_counts = {}, {}
    for row in sorted(
        collect_at_most(top_counts_df, 2 * top_n * MAX_LANGUAGES, "counts"),
        key=lambda row: row.position,
    ):
        (word_counts if row.is_word else class_counts).setdefault(row.lang, {})[
            row.key
        ] = row.total
    return [
        _build_reference(
            language,
            class_counts[language],
            dict(list(word_counts[language].items())[:common_words]),
        )
        for language in sorted(word_counts)
        if class_counts[language][_WORD_GAP_INDEX] >= min_words
    ]


def apply_quality_rules(
    docs: DataFrame,
    references: list[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality statistics computed over each full text, and a `kept` flag.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `base_failed`: too few words, or too many repeated words;
    - `nearest_lang`, `class_distance` and `word_distance`: the best-matching language (the first on ties) and the
      distances to it. `lang` is not read, so an incorrect label does not affect the result.

    A text is kept if it passes the base rules and both distances are within `thresholds`. A null or blank text has
    zero counts and null distances, and fails. If `references` is empty, only the base rules apply.
    """

    def compute_stats(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = TokenizedTexts.of(texts)
        class_counts, symbol_counts = _character_counts(words)
        repeat_counts = _count_repeated_words(words)
        base_failed = (words.counts < thresholds.min_words) | (
            100 * repeat_counts > thresholds.max_repeat_percent * words.counts
        )
        nearest_lang, distance_ratio, class_distance, word_distance = (
            _find_best_language(words, class_counts, references, thresholds)
        )
        is_unscored = (words.counts == 0) | (not references)
        return {
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1) - words.counts,
            "n_symbols": symbol_counts,
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (is_unscored | (distance_ratio <= 1)),
            "nearest_lang": pa.array(nearest_lang, pa.string(), mask=is_unscored),
            "class_distance": pa.array(class_distance, mask=is_unscored),
            "word_distance": pa.array(word_distance, mask=is_unscored),
        }

    return with_analysis(docs, _STATS_SCHEMA, compute_stats)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _build_reference(
    language: str, count_by_class: dict[int, int], count_by_word: dict[int, int]
) -> LanguageReference:
    class_counts = np.array(
        [count_by_class[class_id] for class_id in range(len(CHARACTER_CLASSES))]
    )
    word_counts = np.array(
        [
            *count_by_word.values(),
            count_by_class[_WORD_GAP_INDEX] - sum(count_by_word.values()),
        ]
    )
    return LanguageReference(
        language,
        class_counts / class_counts.sum(),
        np.array(list(count_by_word)),
        word_counts / count_by_class[_WORD_GAP_INDEX],
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], language))
                .cast(pa.string())
            )
            for chunk in chunks(texts, _COUNTING_CHUNK_BYTES):
                words = TokenizedTexts.of(texts[chunk])
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                normalized = _normalize_words(words.vocabulary).dictionary_encode()
                totals = np.bincount(
                    normalized.indices.to_numpy(),
                    word_counts,
                    len(normalized.dictionary),
                ).astype(np.int64)
                hashes = string_hashes(normalized.dictionary).view(np.int64)
                class_counts = _characters_per_word(words.vocabulary)[:-1] @ word_counts
                yield _build_count_batch(
                    language, True, hashes[totals > 0], totals[totals > 0]
                )
                yield _build_count_batch(
                    language, False, np.arange(len(class_counts)), class_counts
                )


def _build_count_batch(
    language: pa.Scalar, is_word: bool, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    constant_columns = {
        "lang": pa.repeat(language, len(keys)),
        "is_word": pa.repeat(is_word, len(keys)),
    }
    return pa.record_batch(constant_columns | {"key": keys, "count": counts})


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)


def _character_class(character: str) -> int:
    """Return a character's class index, or one past the last index for `SYMBOLS`, which are also counted separately."""
    if character in SYMBOLS:
        return len(CHARACTER_CLASSES)
    if character.isupper():
        return CHARACTER_CLASSES.index("upper")
    if character.isascii() and character.islower():
        return CHARACTER_CLASSES.index("lower")
    return CHARACTER_CLASSES.index(
        _CLASS_OF_CATEGORY.get(unicodedata.category(character)[0], "other")
    )


def _characters_per_word(vocabulary: pa.Array) -> np.ndarray:
    """Return a (character class, word) count matrix with a final row for `SYMBOLS`. Each word counts one word gap."""
    codepoints, lengths = code_points(vocabulary)
    class_lookup = np.bincount(codepoints)
    unique_codepoints = np.flatnonzero(class_lookup)
    class_lookup[unique_codepoints] = [
        _character_class(chr(codepoint)) for codepoint in unique_codepoints
    ]
    flat_indices = class_lookup[codepoints] * len(lengths) + ragged.owners(lengths)
    num_rows = len(CHARACTER_CLASSES) + 1
    counts = np.bincount(flat_indices, minlength=num_rows * len(lengths)).reshape(
        num_rows, len(lengths)
    )
    counts[CHARACTER_CLASSES.index("symbol")] += counts[-1]
    counts[_WORD_GAP_INDEX] = 1
    return counts


def _character_counts(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class histogram and the `SYMBOLS` count for each text."""
    counts_per_word = _characters_per_word(words.vocabulary)
    *class_counts, symbol_counts = (
        ragged.row_sums(row.take(words.codes), words.counts) for row in counts_per_word
    )
    return np.column_stack(class_counts), symbol_counts


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = (pc.binary_length(lines).to_numpy() > 0) & ~pc.ascii_is_space(
        lines
    ).to_numpy(False)
    counts = ragged.row_sums(has_word, pc.list_value_length(lines_per_text).to_numpy())
    return (
        counts
        - ragged.sorted_sets(
            lines.dictionary_encode().indices.to_numpy()[has_word], counts
        )[1]
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    trigrams, counts = words.ngrams(
        3, ragged.mix64(np.arange(1, len(words.vocabulary) + 1))
    )
    offsets = ragged.offsets(counts)
    repeat_counts = np.zeros(len(counts), np.int64)
    for row in np.flatnonzero(ragged.sorted_sets(trigrams, counts)[1] < counts):
        row_trigrams = trigrams[offsets[row] : offsets[row + 1]]
        _, inverse, occurrences = np.unique(
            row_trigrams, return_inverse=True, return_counts=True
        )
        repeat_counts[row] = np.convolve(occurrences[inverse] > 1, [True] * 3).sum()
    return repeat_counts


def _find_best_language(
    words: TokenizedTexts,
    class_counts: np.ndarray,
    references: list[LanguageReference],
    thresholds: QualityThresholds,
) -> list[np.ndarray]:
    """Return each text's best-matching language, the larger of its distance-to-threshold ratios, and both distances."""
    num_texts = len(words.counts)
    nearest_lang = np.full(num_texts, "", object)
    best_scores = np.full((3, num_texts), np.inf)
    hashes = pa.array(string_hashes(_normalize_words(words.vocabulary)).view(np.int64))
    row_ids = ragged.owners(words.counts)
    common_hashes = pc.unique(
        pa.array(
            [value for reference in references for value in reference.word_hashes],
            pa.int64(),
        )
    )
    common_indices = (
        pc.index_in(hashes, value_set=common_hashes)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    row_ids = row_ids[common_indices >= 0]
    common_indices = common_indices[common_indices >= 0]
    for reference in references:
        num_bins = len(reference.word_shares)
        bin_lookup = (
            pc.index_in(common_hashes, value_set=pa.array(reference.word_hashes))
            .fill_null(num_bins - 1)
            .to_numpy()
        )
        histograms = np.bincount(
            row_ids * num_bins + bin_lookup[common_indices],
            minlength=num_texts * num_bins,
        ).reshape(num_texts, num_bins)
        histograms[:, -1] += words.counts - histograms.sum(axis=1)
        class_distance = jensen_shannon_distance(class_counts, reference.class_shares)
        word_distance = jensen_shannon_distance(histograms, reference.word_shares)
        distance_ratio = np.maximum(
            class_distance
            / thresholds.allowed(
                thresholds.max_class_distance,
                len(CHARACTER_CLASSES),
                class_counts.sum(axis=1),
            ),
            word_distance
            / thresholds.allowed(thresholds.max_word_distance, num_bins, words.counts),
        )
        is_better = distance_ratio < best_scores[0]
        nearest_lang[is_better] = reference.language
        best_scores[:, is_better] = np.stack(
            [distance_ratio, class_distance, word_distance]
        )[:, is_better]
    return [nearest_lang, *best_scores]
