"""Vectorized text processing within a task, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blotter.llm import ragged

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at once. A single text is never split, even if it is longer.
CHUNK_BYTES = 2 << 20


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of non-null texts, each smaller than `chunk_bytes` excluding its last text."""
    byte_offsets = ragged.offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, count in zip(*ragged.runs(byte_offsets // chunk_bytes), strict=True):
        yield slice(int(start), int(start + count))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count per text."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, so string operations run once per `vocabulary` entry.

    `codes` holds the vocabulary index of every word, in text order, and `counts` holds the word count per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            ragged.row_sums(is_word, pc.list_value_length(word_lists).to_numpy()),
        )

    def ngrams(self, n: int, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word n-gram within each text, and the n-gram count per text.

        `word_hashes` must have one hash per vocabulary entry.
        """
        hashes = word_hashes[self.codes]
        ngram_hashes = hashes[: max(len(hashes) - n + 1, 0)].copy()
        for offset in range(1, n):
            ngram_hashes *= ragged.GOLDEN_GAMMA
            ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        counts = np.maximum(self.counts - n + 1, 0)
        return (
            ragged.mix64(
                ngram_hashes[
                    ragged.concat_ranges(ragged.offsets(self.counts)[:-1], counts)
                ]
            ),
            counts,
        )
