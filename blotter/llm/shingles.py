"""Represent texts as sets of hashed word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blotter.llm import ragged
from blotter.llm.texts import TokenizedTexts, string_hashes


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text, stored as a flat `tokens` array with per-set `sizes`."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build `width`-word shingles from ASCII-lowercased texts. Shorter texts yield one shingle; blank ones none."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        word_hashes = string_hashes(words.vocabulary)
        pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        if pad_counts.any():
            pad_positions = np.repeat(ragged.offsets(words.counts)[1:], pad_counts)
            words = TokenizedTexts(
                words.vocabulary,
                np.insert(words.codes, pad_positions, len(word_hashes)),
                words.counts + pad_counts,
            )
        return cls(
            *ragged.sorted_sets(
                *words.ngrams(width, np.append(word_hashes, np.uint64(0)))
            )
        )

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given row indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.tokens[
                ragged.concat_ranges(ragged.offsets(self.sizes)[indices], sizes)
            ],
            sizes,
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two 64-bit integers, used to detect identical sets."""
        serialized_sets = ragged.to_binary(self.tokens, self.sizes).to_numpy(False)
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, serialized_sets)), np.int64
        ).reshape(-1, 2)
