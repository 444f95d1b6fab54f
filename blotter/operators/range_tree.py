"""Task-local, vectorized range queries that count the sources within each probe's radius and time range.

A block's sources are indexed in a quadtree whose nodes keep their sources in time order. A node whose bounding box
is fully inside a probe's search circle is counted with two binary searches, one fully outside is pruned, and only
partially overlapping nodes are expanded. A dense cluster of points therefore costs no more than a single point,
unless the circle's boundary crosses it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Number of rows to buffer before searching. Blocks are never split across chunks.
ROWS_PER_CHUNK = 100_000

_PROBE_BATCH_SIZE = 2048

# Nodes with at most this many sources in a probe's time range are scanned directly instead of expanded.
_LEAF_SIZE = 8

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def search_blocks(
    batches: Iterator[pa.RecordBatch], radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield each `probe` that matches sources in its `block`, with their `count`, `first` and `last`.

    Intended for `mapInArrow`. Input rows have `block`, `x`, `y`, `start`, `end`, `count`, and either `probe` or
    `source`. They must be sorted by `block` and `start`, which is a source's timestamp. Ties go to the earlier row.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        blocks = batch["block"].to_numpy()
        last_block_start = (
            int(np.searchsorted(blocks, blocks[-1]))
            if buffered_rows >= ROWS_PER_CHUNK
            else 0
        )
        if last_block_start:
            yield from _search_table(
                pa.Table.from_batches([*buffer, batch[:last_block_start]]), radius
            ).to_batches()
            buffer, buffered_rows = [], 0
        buffer.append(batch[last_block_start:])
        buffered_rows += len(batch) - last_block_start
    if buffered_rows:
        yield from _search_table(pa.Table.from_batches(buffer), radius).to_batches()


class _TreeLevel:
    """One level of the quadtree. Sources are identified by row index, which follows time order within a block."""

    def __init__(
        self, points: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> None:
        self.points, self._counts = points, counts
        self.labels, self.box_of, sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        self.sources = np.argsort(self.box_of, kind="stable")
        self._keys = self.box_of[self.sources] * len(labels) + self.sources
        self.counts_before = np.concatenate([[0], np.cumsum(counts[self.sources])])
        self.low = np.minimum.reduceat(
            points[:, self.sources], np.cumsum(sizes) - sizes, axis=1
        )
        self.high = np.maximum.reduceat(
            points[:, self.sources], np.cumsum(sizes) - sizes, axis=1
        )

    @cached_property
    def quarters(self) -> _TreeLevel:
        """The child level. The quadrants of box b are labeled 4b to 4b + 3."""
        midpoints = np.minimum(
            (self.low + self.high) / 2, np.nextafter(self.high, -np.inf)
        )
        is_east, is_north = self.points > midpoints[:, self.box_of]
        return _TreeLevel(
            self.points, self._counts, 4 * self.box_of + 2 * is_north + is_east
        )

    def place(self, box: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return the lower-bound offset in `sources` for row index `source` within `box`."""
        return np.searchsorted(self._keys, box * len(self._keys) + source)


def _search_table(rows: pa.Table, radius: float) -> pa.Table:
    sources = rows.filter(rows["source"].is_valid())
    probes = rows.filter(rows["probe"].is_valid())
    source_blocks = sources["block"].to_numpy()
    probe_blocks = probes["block"].to_numpy()
    roots = _TreeLevel(_points(sources), sources["count"].to_numpy(), source_blocks)
    times, time_idx = np.unique(sources["start"].to_numpy(), return_inverse=True)
    sort_keys = np.searchsorted(roots.labels, source_blocks) * len(times) + time_idx
    box = np.searchsorted(roots.labels, probe_blocks)
    begin = np.searchsorted(
        sort_keys, box * len(times) + np.searchsorted(times, probes["start"].to_numpy())
    )
    end = np.searchsorted(
        sort_keys,
        box * len(times) + np.searchsorted(times, probes["end"].to_numpy(), "right"),
    )

    # Reverse the row indices within each tie, so the maximum selects the first row with the latest timestamp.
    tie_starts = np.searchsorted(sort_keys, sort_keys)
    reversed_idx = (
        tie_starts
        + np.searchsorted(sort_keys, sort_keys, "right")
        - 1
        - np.arange(len(sort_keys))
    )

    count = np.zeros(len(probes), np.int64)
    first = np.full(len(probes), len(sources))
    last = np.full(len(probes), -1)
    active_probes = np.flatnonzero(np.isin(probe_blocks, roots.labels) & (begin < end))
    centers = _points(probes)
    for probe_batch in np.split(
        active_probes, range(_PROBE_BATCH_SIZE, len(active_probes), _PROBE_BATCH_SIZE)
    ):
        for level, probe, low, high in _find_covering_ranges(
            roots, probe_batch, box[probe_batch], centers, radius, begin, end
        ):
            np.add.at(
                count, probe, level.counts_before[high] - level.counts_before[low]
            )
            np.minimum.at(first, probe, level.sources[low])
            latest = level.sources[high - 1]
            first_tied = np.maximum(
                level.place(level.box_of[latest], tie_starts[latest]), low
            )
            np.maximum.at(last, probe, reversed_idx[level.sources[first_tied]])

    matched_idx = np.flatnonzero(last >= 0)
    source_indices = {
        "first": first[matched_idx],
        "last": reversed_idx[last[matched_idx]],
    }
    source_cols = {
        name: sources["source"].take(indices)
        for name, indices in source_indices.items()
    }
    return pa.table(
        {
            "probe": probes["probe"].take(matched_idx),
            "count": count[matched_idx],
            **source_cols,
        }
    )


def _find_covering_ranges(
    level: _TreeLevel,
    probe: np.ndarray,
    box: np.ndarray,
    centers: np.ndarray,
    radius: float,
    *row_bounds: np.ndarray,
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ranges of each level's `sources` that exactly cover each probe's matches within `box` and `row_bounds`."""
    while True:
        low, high = (level.place(box, bound[probe]) for bound in row_bounds)
        delta_low = level.low[:, box] - centers[:, probe]
        delta_high = level.high[:, box] - centers[:, probe]
        intersects = (low < high) & (
            _euclidean_norm(np.maximum(np.maximum(delta_low, -delta_high), 0)) <= radius
        )
        is_contained = intersects & (
            _euclidean_norm(np.maximum(-delta_low, delta_high)) <= radius
        )
        yield level, probe[is_contained], low[is_contained], high[is_contained]

        is_leaf = intersects & ~is_contained & (high - low <= _LEAF_SIZE)
        leaf_probes, offsets = _expand_ranges(
            probe[is_leaf], low[is_leaf], high[is_leaf]
        )
        in_radius = (
            _euclidean_norm(
                level.points[:, level.sources[offsets]] - centers[:, leaf_probes]
            )
            <= radius
        )
        yield level, leaf_probes[in_radius], offsets[in_radius], offsets[in_radius] + 1

        needs_split = intersects & ~is_contained & ~is_leaf
        if not needs_split.any():
            return
        level = level.quarters
        probe, box = _expand_ranges(
            probe[needs_split],
            *np.searchsorted(
                level.labels, [4 * box[needs_split], 4 * box[needs_split] + 4]
            ),
        )


def _expand_ranges(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of owner IDs and indices."""
    sizes = ends - starts
    return np.repeat(owners, sizes), np.arange(sizes.sum()) + np.repeat(
        ends - np.cumsum(sizes), sizes
    )


def _points(rows: pa.Table) -> np.ndarray:
    return np.stack([rows["x"].to_numpy(), rows["y"].to_numpy()])


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    """Return vector lengths. Rounding matches `geometry.distance_km` and is monotonic, so box and point checks agree."""
    return np.sqrt(vectors[0] * vectors[0] + vectors[1] * vectors[1])
