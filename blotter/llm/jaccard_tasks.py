"""Executor-side text processing for the Jaccard join. See `jaccard_join` for how the steps fit together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm import ragged
from blotter.llm.pigeonhole import SizeBands, Subsets, find_similar_sets
from blotter.llm.postings import Postings
from blotter.llm.shingles import ShingleSets
from blotter.llm.texts import chunks

# A set belongs to one or two size bands and has a `member` ID in each. It must probe `lookups` of the band's
# `segments`; `spare` is its number of non-empty subsets minus `lookups`.
PROFILE_COLUMNS = """
    digest binary, n_shingles bigint,
    bands array<struct<band: bigint, member: bigint, segments: bigint, lookups: bigint, spare: bigint>>
"""


@dataclass(frozen=True)
class JoinTasks:
    """The text-processing steps of a Jaccard join."""

    width: int
    bands: SizeBands

    def profiles(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the `PROFILE_COLUMNS` for each text."""
        sets = ShingleSets.of(texts, self.width)
        digests = sets.digests()
        row_indices, band_ids = self.bands.memberships(sets.sizes)
        subsets = Subsets.of(sets.take(row_indices), band_ids, self.bands)
        lookups = self.bands.max_difference(sets.sizes[row_indices], band_ids) + 1
        memberships = {
            "band": band_ids,
            "member": _member_ids(digests[row_indices], band_ids),
            "segments": subsets.per_set,
            "lookups": lookups,
            "spare": ragged.row_sums(subsets.sizes > 0, subsets.per_set) - lookups,
        }
        offsets = ragged.offsets(np.bincount(row_indices, minlength=len(texts)))
        return {
            "digest": ragged.to_binary(digests, np.full(len(texts), 2)),
            "n_shingles": sets.sizes,
            "bands": pa.ListArray.from_arrays(
                offsets, pa.record_batch(memberships).to_struct_array()
            ),
        }

    def member_postings(self, docs: pa.RecordBatch) -> Postings:
        """Return (signature, member ID) postings for the non-empty subsets of each text in each of its bands."""
        sets = ShingleSets.of(docs["text"], self.width)
        row_indices, band_ids = self.bands.memberships(sets.sizes)
        subsets = Subsets.of(sets.take(row_indices), band_ids, self.bands)
        member_ids = np.repeat(
            _member_ids(sets.digests()[row_indices], band_ids), subsets.per_set
        )
        return subsets.signatures[subsets.sizes > 0], member_ids[subsets.sizes > 0]

    def cell_postings(self, docs: pa.RecordBatch) -> Postings:
        """Return (signature, cell) postings for all subsets of each indexed document, including empty subsets."""
        subsets = self._subsets(docs)
        return subsets.signatures, np.repeat(docs["cell"].to_numpy(), subsets.per_set)

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each document's `text` with the `signatures` of its subsets."""
        for docs in (
            batch[chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            subsets = self._subsets(docs)
            signature_lists = pa.ListArray.from_arrays(
                ragged.offsets(subsets.per_set), subsets.signatures.view(np.int64)
            )
            yield docs.drop_columns("text").append_column("signatures", signature_lists)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return each matched set's count of matching rows (`links`) and component representative (`hub`) in a tile.

        Each batch of probe rows (`is_visitor`) is compared with all of the cell's indexed rows. The indexed rows are
        compared with each other only in batch 0.
        """
        tile = tile.sort_by("is_visitor")
        sets = ShingleSets.of(tile["text"].combine_chunks(), self.width)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        num_indexed = len(tile) - int(tile["is_visitor"].to_numpy().sum())
        first_probe = num_indexed if tile["batch"][0].as_py() else 0
        match_counts = np.zeros(len(tile), np.int64)
        components = np.arange(len(tile))
        for probe, matches in find_similar_sets(
            sets, tile["band"][0].as_py(), self.bands, num_indexed, first_probe
        ):
            match_counts[probe] += copies[matches].sum()
            match_counts[matches] += copies[probe]
            should_merge = np.zeros(len(tile), bool)
            should_merge[components[matches]] = True
            components[should_merge[components]] = probe
        return pa.table(
            {"node": nodes, "hub": nodes[components], "links": match_counts}
        ).filter(match_counts > 0)

    def _subsets(self, docs: pa.RecordBatch) -> Subsets:
        sets = ShingleSets.of(docs["text"], self.width)
        return Subsets.of(sets, docs["band"].to_numpy(), self.bands)


def _member_ids(digests: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
    return ragged.mix64(digests[:, 0] + band_ids).view(np.int64)
