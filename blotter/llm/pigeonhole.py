"""In-memory partition filter for exact set similarity joins (Deng, Li, Wen and Feng, 2015).

Two sets that meet the Jaccard threshold differ in at most d tokens, where d depends on their sizes. The token universe
is hash-partitioned into segments, which splits each set into subsets. Probing the index with a subset finds every set
that is identical in that segment; also probing one-token deletions finds those that differ by one token. A set that
is not found has at least one or two differences in that segment, respectively. Any allocation of d + 1 such lookups
across segments therefore finds every match, and lookups are allocated to minimize the number of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm import ragged
from blotter.llm.shingles import ShingleSets

# Ratio between the upper bounds of consecutive bands, unless the threshold requires a larger one.
_BAND_GROWTH = Fraction(3, 2)

# A band has more segments than its largest set must probe, by a factor plus a constant. With this slack, even a tiny
# set almost never has to probe an empty subset, which would match most other sets.
_SEGMENT_FACTOR = Fraction(6, 5)
_EXTRA_SEGMENTS = 32

_LARGEST_SET = 1 << 31
_HALF_HASH_BITS = np.uint64(32)


class SizeBands:
    """Bands of set sizes, each with its own number of segments. A pair belongs to the band of its smaller set."""

    def __init__(self, threshold: float) -> None:
        if not 0.5 <= threshold <= 1:
            raise ValueError("the similarity threshold must lie between 0.5 and 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._shared = ratio.numerator
        self._whole = ratio.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < _LARGEST_SET:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / ratio))
            )
        self.tops = np.array(upper_bounds)
        lookups = self.max_difference(self.tops, np.arange(len(upper_bounds))) + 1
        self.segments = (
            np.array(
                [math.floor(count * _SEGMENT_FACTOR) for count in lookups.tolist()]
            )
            + _EXTRA_SEGMENTS
        )

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set indices, bands) pairing each set with its own band, and the one below if it could match there."""
        own_band = np.searchsorted(self.tops, sizes)
        min_band = np.searchsorted(self.tops, -(-sizes * self._shared // self._whole))
        counts = np.where(sizes > 0, own_band - min_band + 1, 0)
        return ragged.owners(counts), ragged.concat_ranges(min_band, counts)

    def max_difference(
        self, sizes: np.ndarray, band_ids: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and any match in the given band."""
        max_match_size = np.where(
            sizes <= self.tops[band_ids],
            sizes * self._whole // self._shared,
            self.tops[band_ids],
        )
        return (
            (sizes + max_match_size)
            * (self._whole - self._shared)
            // (self._whole + self._shared)
        )

    def is_similar(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each overlap meets the Jaccard threshold, using integer arithmetic."""
        return overlap * self._whole >= (size + other_sizes - overlap) * self._shared


@dataclass(frozen=True)
class Subsets:
    """Sets partitioned by their bands' segments, with one (possibly empty) subset per set and segment.

    A subset's signature is the sum of its tokens plus a hash of its band and segment. Subtracting a token therefore
    gives the signature of the subset without that token.
    """

    signatures: np.ndarray
    sizes: np.ndarray
    per_set: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, band_ids: np.ndarray, bands: SizeBands) -> Subsets:
        """Partition each set into its band's segments. Segments are ordered by token value, so subsets are contiguous."""
        num_segments = bands.segments[band_ids]
        segment_ids = (sets.tokens >> _HALF_HASH_BITS) * np.repeat(
            num_segments.astype(np.uint64), sets.sizes
        ) >> _HALF_HASH_BITS
        subset_ids = segment_ids.view(np.int64) + np.repeat(
            ragged.offsets(num_segments)[:-1], sets.sizes
        )
        sizes = np.bincount(subset_ids, minlength=num_segments.sum())
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.tokens)])[
            ragged.offsets(sizes)
        ]
        return cls(
            ragged.mix64(ragged.concat_ranges((band_ids + 1) << 40, num_segments))
            + np.diff(prefix_sums),
            sizes,
            num_segments,
        )


def find_similar_sets(
    sets: ShingleSets, band: int, bands: SizeBands, indexed: int, first_probe: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (probe index, match indices) for each set from `first_probe` onward that has matches in this band.

    Only the first `indexed` sets are searched, and a probe is compared only with sets that precede it.
    """
    subsets = Subsets.of(sets, np.full(len(sets.sizes), band), bands)
    max_diffs = bands.max_difference(sets.sizes, band)
    postings, starts, lengths, lists_per_set = _select_posting_lists(
        sets, subsets, max_diffs, indexed
    )
    list_offsets = ragged.offsets(lists_per_set)
    overlaps = _IntersectionCounter(sets)
    for probe in (first_probe + np.flatnonzero(lists_per_set[first_probe:])).tolist():
        list_slice = slice(list_offsets[probe], list_offsets[probe + 1])
        size = sets.sizes[probe]
        is_candidate = np.zeros(indexed, bool)
        is_candidate[
            postings[ragged.concat_ranges(starts[list_slice], lengths[list_slice])]
        ] = True
        candidates = np.flatnonzero(is_candidate[:probe])
        min_sizes = np.minimum(sets.sizes[candidates], size)
        candidates = candidates[
            (min_sizes <= bands.tops[band])
            & bands.is_similar(min_sizes, size, sets.sizes[candidates])
        ]
        if len(candidates):
            matches = candidates[
                bands.is_similar(
                    overlaps.between(probe, candidates), size, sets.sizes[candidates]
                )
            ]
            if len(matches):
                yield probe, matches


def allocate_lookups(
    exact_costs: np.ndarray, deletion_costs: np.ndarray, lookups: np.ndarray
) -> np.ndarray:
    """Allocate each row's `lookups` across segments: 0 = skip, 1 = exact match, 2 = match within one token.

    Steps are chosen greedily by cost. If a segment's second step is cheaper than its first, both use their mean cost,
    since the second requires the first.
    """
    mean_costs = (exact_costs + deletion_costs) / 2
    step_costs = np.stack(
        [np.minimum(exact_costs, mean_costs), np.maximum(deletion_costs, mean_costs)],
        axis=2,
    )
    cost_order = step_costs.reshape(len(step_costs), -1).argsort(axis=1, kind="stable")
    is_selected = np.empty(cost_order.shape, bool)
    np.put_along_axis(
        is_selected,
        cost_order,
        np.arange(is_selected.shape[1]) < lookups[:, None],
        axis=1,
    )
    return is_selected.reshape(step_costs.shape).sum(axis=2)


class _InvertedIndex:
    """An index from signatures to the sets containing them. Each posting list is a contiguous slice of `holders`."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray) -> None:
        order = np.argsort(signatures)
        self.holders = set_ids[order]
        starts, lengths = ragged.runs(signatures[order])
        self._signatures = pa.array(signatures[order[starts]])
        self._starts = np.append(starts, 0)
        self._lengths = np.append(lengths, 0)

    def lookup(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each signature's posting list."""
        indices = (
            pc.index_in(signatures, value_set=self._signatures).fill_null(-1).to_numpy()
        )
        return self._starts[indices], self._lengths[indices]


def _select_posting_lists(
    sets: ShingleSets, subsets: Subsets, max_diffs: np.ndarray, indexed: int
) -> tuple[np.ndarray, ...]:
    """Return the postings of both indexes, the starts and lengths of the selected lists, and the list count per set."""
    subset_to_set = ragged.owners(subsets.per_set)
    token_to_subset = ragged.owners(subsets.sizes)
    token_to_set = subset_to_set[token_to_subset]
    deletion_signatures = subsets.signatures[token_to_subset] - sets.tokens
    subset_index = _InvertedIndex(
        subsets.signatures[subset_to_set < indexed],
        subset_to_set[subset_to_set < indexed],
    )
    deletion_index = _InvertedIndex(
        deletion_signatures[token_to_set < indexed],
        token_to_set[token_to_set < indexed],
    )

    exact_starts, exact_counts = subset_index.lookup(subsets.signatures)
    larger_starts, larger_counts = deletion_index.lookup(subsets.signatures)
    smaller_starts, smaller_counts = subset_index.lookup(deletion_signatures)
    costs = exact_counts - (subset_to_set < indexed), larger_counts + ragged.row_sums(
        smaller_counts, subsets.sizes
    )
    levels = allocate_lookups(
        *(cost.reshape(len(sets.sizes), -1) for cost in costs), max_diffs + 1
    ).ravel()

    probe_ids = np.concatenate([subset_to_set, subset_to_set, token_to_set])
    starts = np.concatenate(
        [exact_starts, larger_starts + len(subset_index.holders), smaller_starts]
    )
    lengths = np.concatenate(
        [
            exact_counts * ((levels > 0) & (costs[0] > 0)),
            larger_counts * (levels > 1),
            smaller_counts * (levels > 1)[token_to_subset],
        ]
    )
    selected = np.flatnonzero(lengths)
    selected = selected[np.argsort(probe_ids[selected], kind="stable")]
    lists_per_set = np.bincount(probe_ids[selected], minlength=len(sets.sizes))
    return (
        np.concatenate([subset_index.holders, deletion_index.holders]),
        starts[selected],
        lengths[selected],
        lists_per_set,
    )


class _IntersectionCounter:
    """Compute exact set intersection sizes.

    Frequent tokens are stored in bitsets, so near-duplicates are compared 64 tokens at a time. Tokens that occur in
    only one set cannot overlap and are skipped.
    """

    def __init__(self, sets: ShingleSets) -> None:
        codes = pa.array(sets.tokens).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(codes)
        is_frequent = frequencies > max(len(sets.sizes) // 64, 1)
        frequent_mask = is_frequent[codes]
        rare_mask = (~is_frequent & (frequencies > 1))[codes]
        bitmap = np.zeros((len(sets.sizes), -(-is_frequent.sum() // 64) * 64), bool)
        bitmap[
            ragged.owners(sets.sizes)[frequent_mask],
            (np.cumsum(is_frequent) - 1)[codes[frequent_mask]],
        ] = True
        self._bits = np.packbits(bitmap, axis=1).view(np.uint64)
        self._codes = codes[rare_mask]
        self._counts = ragged.row_sums(rare_mask, sets.sizes)
        self._starts = ragged.offsets(self._counts)
        self._marks = np.zeros(len(frequencies), bool)

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count the tokens that the probe set shares with each candidate set."""
        probe_codes = self._codes[self._starts[probe] : self._starts[probe + 1]]
        counts = self._counts[candidates]
        self._marks[probe_codes] = True
        rare_overlap = ragged.row_sums(
            self._marks[
                self._codes[ragged.concat_ranges(self._starts[candidates], counts)]
            ],
            counts,
        )
        self._marks[probe_codes] = False
        return rare_overlap + np.bitwise_count(
            self._bits[candidates] & self._bits[probe]
        ).sum(axis=1, dtype=np.int64)
