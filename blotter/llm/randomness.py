"""Statistical randomness tests that distinguish generated keys from words, names and patterns.

A key is uniformly random over the alphabet of its encoding. Each test gives a z-score that is approximately standard
normal for random strings and grows with the square root of the length for non-random ones.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

# Character classes of common key encodings, smallest alphabet first. There is no letters-only encoding: words are
# tested as base62, where their lack of digits and uppercase letters marks them as non-random.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": ("+/" + string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64url": ("-_" + string.digits, string.ascii_uppercase, string.ascii_lowercase),
}

# Ordinary strings have a combined z-score of at least this value times sqrt(length). Words in prose reach about
# 1.7, and mixed-case identifiers, which are the closest to random, about 1.
TYPICAL_DEVIATION = 0.9

# An absolute z-score above this rejects randomness at any length. The check is two-sided because an alphabet
# written out in order is too uniform to be random.
MAX_DEVIATION = 4.5

_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}


@dataclass(frozen=True)
class RandomnessScores:
    """Z-scores for one string. Higher is less random: more skewed, fewer runs, stronger serial correlation."""

    encoding: str
    length: int
    uniformity: float
    runs: float
    correlation: float

    @classmethod
    def of(cls, token: str) -> RandomnessScores:
        """Score a string of at least two characters from the alphabets in `ENCODINGS`."""
        if "-" in token or "_" in token:
            token = token.replace("+", "-").replace("/", "_")
        encoding = infer_encoding(token)
        classes = ENCODINGS[encoding]
        alphabet = "".join(classes)
        class_lookup = [
            class_id for class_id, members in enumerate(classes) for _ in members
        ]
        symbols = list(map(alphabet.index, token))
        class_ids = [class_lookup[symbol] for symbol in symbols]
        class_probs = [len(members) / len(alphabet) for members in classes]
        uniformity = (
            _symbol_uniformity(symbols, len(alphabet))
            + _class_uniformity(class_ids, class_probs)
        ) / math.sqrt(2)
        return cls(
            encoding,
            len(token),
            uniformity,
            _runs(class_ids, class_probs),
            _serial_correlation(symbols, len(alphabet)),
        )

    @property
    def departure(self) -> float:
        """The three z-scores combined using Stouffer's method."""
        return (self.uniformity + self.runs + self.correlation) / math.sqrt(3)

    @property
    def p_ordinary(self) -> float:
        """The probability that an ordinary string of this length looks this random. Power is low for short strings."""
        if (
            max(
                map(abs, (self.uniformity, self.runs, self.correlation, self.departure))
            )
            > MAX_DEVIATION
        ):
            return 1.0
        return NormalDist().cdf(
            self.departure - TYPICAL_DEVIATION * math.sqrt(self.length)
        )


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that covers `token`, or base62 if it has only letters."""
    if token.isalpha():
        return "base62"
    return next(
        name for name, alphabet in _ALPHABETS.items() if alphabet.issuperset(token)
    )


def benjamini_hochberg(
    p_values: Sequence[float], false_discovery_rate: float
) -> list[bool]:
    """Return whether each hypothesis is rejected by the Benjamini-Hochberg procedure."""
    ranked = enumerate(sorted(p_values), start=1)
    cutoff = max(
        (p for rank, p in ranked if p <= false_discovery_rate * rank / len(p_values)),
        default=-1.0,
    )
    return [p <= cutoff for p in p_values]


def _symbol_uniformity(symbols: list[int], alphabet_size: int) -> float:
    sum_of_squares = sum(count * count for count in Counter(symbols).values())
    return _chi_squared_score(
        alphabet_size * sum_of_squares / len(symbols) - len(symbols), alphabet_size - 1
    )


def _class_uniformity(class_ids: list[int], class_probs: list[float]) -> float:
    """Run a chi-squared test on character classes, which retains power for strings shorter than their alphabet."""
    expected = [p * len(class_ids) for p in class_probs]
    statistic = sum(
        (class_ids.count(class_id) - count) ** 2 / count
        for class_id, count in enumerate(expected)
    )
    return _chi_squared_score(statistic, len(class_probs) - 1)


def _chi_squared_score(statistic: float, degrees_of_freedom: int) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (math.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(
        variance
    )


def _runs(class_ids: list[int], class_probs: list[float]) -> float:
    """Return the runs test z-score, positive when there are fewer character class runs than in independent draws."""
    num_pairs = len(class_ids) - 1
    p_same_pair = sum(p**2 for p in class_probs)
    p_same_triple = sum(p**3 for p in class_probs)
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (
        sum(left == right for left, right in pairwise(class_ids))
        - num_pairs * p_same_pair
    ) / math.sqrt(variance)


def _serial_correlation(symbols: list[int], alphabet_size: int) -> float:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    sum_of_products = sum(
        (left - mean) * (right - mean) for left, right in pairwise(symbols)
    )
    return sum_of_products / variance / math.sqrt(len(symbols) - 1)
