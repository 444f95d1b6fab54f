"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), whose similarity tracks edit distance.

A text is treated as a sequence of k-mers, each tagged with its occurrence number so that repeats are distinct. Each
fingerprint slot selects the few tagged k-mers with the smallest hashes and hashes them in text order. Two texts
match in a slot only if they share those k-mers in the same order. Unlike plain MinHash, this distinguishes a text
from a copy with its sentences reordered.

A single hash both assigns a k-mer to a slot and ranks it within that slot, so cost does not grow with the slot count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    zip_with,
)

from blotter.llm import ragged
from blotter.llm.columns import with_analysis
from blotter.llm.texts import code_points

_SLOT_DIGITS = 4
_EMPTY_SLOT = "0" * _SLOT_DIGITS

# Several arrays of eight bytes per character are in memory at once. This chunk size keeps them in the CPU cache.
_CHUNK_BYTES = 64 << 10

# A sort key packs a hash into its upper 32 bits and an index into its lower 32 bits.
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch with `slots` slots, each hashing `selected` k-mers of `kmer_length` code points."""

    kmer_length: int = 10
    selected: int = 2
    slots: int = 128

    def fingerprints(self, texts: pa.Array) -> list[str]:
        """Return a fingerprint per text, with four hex digits per slot and 0000 for slots without a k-mer."""
        points, lengths = code_points(texts)
        hashes, positions = _hash_kmer_occurrences(
            _kmer_hashes(points, lengths, self.kmer_length), lengths
        )
        slot_in_text = ((hashes & _LOW_HALF) * np.uint64(self.slots) >> _HALF).view(
            np.int64
        )
        slots = np.repeat(np.arange(len(texts)) * self.slots, lengths) + slot_in_text
        min_indices = _min_hash_indices(
            hashes, slots, len(texts) * self.slots, self.selected
        )
        ordered_indices = np.take_along_axis(
            min_indices,
            np.append(positions, len(positions))[min_indices].argsort(axis=0),
            axis=0,
        )
        slot_hashes = np.zeros(min_indices.shape[1], np.uint64)
        for selected_hashes in np.append(hashes, np.uint64(0))[ordered_indices]:
            slot_hashes = ragged.mix64(slot_hashes + selected_hashes)
        values = np.where(min_indices[0] < 0, 0, slot_hashes % 0xFFFF + 1).astype(">u2")
        return [row.tobytes().hex() for row in values.reshape(len(texts), self.slots)]


def add_fingerprints(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add `fingerprint`, a fixed-length string computed solely from the full `text`.

    Fingerprints are sensitive to case and whitespace. Null is treated as empty text, which has only empty slots.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[str]]:
        return {"fingerprint": sketch.fingerprints(texts)}

    return with_analysis(docs, "fingerprint string", compute_fingerprints, _CHUNK_BYTES)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots, ignoring slots empty in both fingerprints. Two empty texts score 1."""

    def compare_slots(left_slot: Column, right_slot: Column) -> Column:
        return when(
            (left_slot != _EMPTY_SLOT) | (right_slot != _EMPTY_SLOT),
            (left_slot == right_slot).cast("int"),
        )

    slots = (
        regexp_extract_all(side, lit(f".{{{_SLOT_DIGITS}}}"), 0)
        for side in (left, right)
    )
    return aggregate(
        array_compact(zip_with(*slots, compare_slots)),
        struct(lit(0).alias("agreeing"), lit(0).alias("filled")),
        lambda acc, is_match: struct(
            (acc.agreeing + is_match).alias("agreeing"),
            (acc.filled + 1).alias("filled"),
        ),
        lambda acc: coalesce(try_divide(acc.agreeing, acc.filled), lit(1.0)),
    )


def _kmer_hashes(
    points: np.ndarray, lengths: np.ndarray, kmer_length: int
) -> np.ndarray:
    """Return a 32-bit hash of the k-mer ending at each code point. K-mers at the start of a text are shorter."""
    pad_indices = np.repeat(ragged.offsets(lengths)[:-1], kmer_length - 1)
    padded = np.insert(points + np.uint32(1), pad_indices, 0).astype(np.uint64)
    window_hashes = np.zeros(max(len(padded) - kmer_length + 1, 0), np.uint64)
    for offset in range(kmer_length):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= ragged.GOLDEN_GAMMA
    return window_hashes[padded[kmer_length - 1 :] != 0] >> _HALF


def _hash_kmer_occurrences(
    kmers: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each k-mer with its occurrence number. Return hashes and original positions, reordered within each text."""
    indices = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = ragged.sorted_rows(kmers << _HALF | indices, lengths)
    positions = sorted_keys & _LOW_HALF
    sorted_keys -= positions
    is_first = np.ones(len(sorted_keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    is_first[ragged.offsets(lengths)[:-1][lengths > 0]] = True
    occurrences = indices - np.maximum.accumulate(indices * is_first)
    return ragged.mix64(sorted_keys + occurrences), positions.view(np.int64)


def _min_hash_indices(
    hashes: np.ndarray, slots: np.ndarray, slot_count: int, hashes_per_slot: int
) -> np.ndarray:
    """Return the indices of each slot's `hashes_per_slot` smallest hashes, one column per slot, padded with -1."""
    sentinel = np.iinfo(np.uint64).max
    sort_keys = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
    min_indices = np.empty((hashes_per_slot, slot_count), np.int64)
    for row in min_indices:
        min_keys = np.full(slot_count, sentinel, np.uint64)
        np.minimum.at(min_keys, slots, sort_keys)
        row[:] = min_keys.astype(np.uint32).view(np.int32)
        sort_keys[row[row >= 0]] = sentinel
    return min_indices
