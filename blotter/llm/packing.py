"""Pack documents into training sequences using first-fit decreasing.

A document is split only if it is longer than a sequence. Documents are randomly assigned to groups of bounded size,
and each group is packed independently. Every group has about the same length distribution as the full corpus, so
partitioning the problem adds only about half a sequence of padding per group.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from blotter.llm import ragged
from blotter.llm.columns import other_columns, sanitize_text, broadcast_model
from blotter.llm.memory import release_unused_memory
from blotter.llm.texts import chunks
from blotter.llm.tokens import TextEncoder

SEQUENCE_LENGTH = 2048

_PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, group bigint"

# Larger than the default chunk size, since each chunk requires a lookup against the entire word cache.
_CHUNK_BYTES = 6 << 20


class CapacityTree:
    """A tournament tree over bins. Leaves store each bin's free capacity; inner nodes store the max of their children."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in logarithmic time. Return the bin index and item offset."""
        free, node = self._free, 1
        if size > free[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return a (bin, offset) row for each item. Items of equal size are placed in input order."""
    tree = CapacityTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        placements[index] = tree.place(sizes[index])
    return placements


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    docs_per_group: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and split the result into pieces of at most `sequence_length` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian 32-bit
    integers), `doc_tokens` and the document's random `group`. `tokenizer_file` is read only on the machine that
    submits the job. A null or blank text produces only `eos_token_id`. Rows with a duplicate or null `doc_id` are
    treated as separate documents and assigned to groups independently.
    """
    num_groups = max(1, math.ceil(docs.count() / docs_per_group))
    encoder = broadcast_model(docs, TextEncoder(tokenizer_file))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        hash_counts = Counter()
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                rows = batch[chunk]
                token_ids, counts = encoder.value.encode(rows["text"].cast(pa.string()))
                groups = _deduplicate_draws(
                    rows["draw"].to_pylist(), hash_counts
                ) % np.uint64(num_groups)
                ids_with_eos = np.insert(
                    token_ids, ragged.offsets(counts)[1:], eos_token_id
                )
                yield _build_piece_batch(
                    rows["doc_id"],
                    groups.astype(np.int64),
                    ids_with_eos,
                    counts + 1,
                    sequence_length,
                )

    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text(), doc_hash
    ).mapInArrow(tokenize_batches, _PIECE_COLUMNS)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack pieces contiguously into sequences, replacing `group` with `sequence_id` and `offset`.

    Only `doc_id`, `start`, `length` and `group` are required. Other columns are carried through the shuffle, so drop
    `ids` first if only the layout is needed. Pieces of equal length are placed in order of `doc_id` and `start`.
    """
    pieces = pieces.select(*other_columns(pieces, ["sequence_id", "offset"]))

    def pack_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(
            ordered["length"].to_pylist(), sequence_length
        ).T
        sequence_ids = (ordered["group"].to_numpy() << 32) + bins
        packed = ordered.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))
        return packed.drop_columns("group").take(np.lexsort((offsets, bins)))

    schema = (
        pieces.drop("group").schema.add("sequence_id", "long").add("offset", "long")
    )
    return pieces.groupBy("group").applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its unpadded `ids`, and the `doc_ids` and `lengths` of its pieces."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _deduplicate_draws(hashes: list[int], hash_counts: Counter) -> np.ndarray:
    """Salt each hash with its occurrence count in the task, so duplicate rows do not all land in one group."""
    salts = np.empty(len(hashes), np.int64)
    for index, doc_hash in enumerate(hashes):
        salts[index] = hash_counts[doc_hash]
        hash_counts[doc_hash] += 1
    return ragged.mix64(np.array(hashes, np.int64) + salts)


def _build_piece_batch(
    doc_ids: pa.Array,
    groups: np.ndarray,
    token_ids: np.ndarray,
    counts: np.ndarray,
    max_length: int,
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_length)
    doc_indices = ragged.owners(piece_counts)
    starts = ragged.concat_ranges(0, piece_counts) * max_length
    lengths = np.minimum(counts[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": ragged.to_binary(token_ids.astype("<u4", copy=False), lengths),
            "doc_tokens": counts[doc_indices],
            "group": groups[doc_indices],
        }
    )
