"""Find signatures with more than one owner in a large set of (signature, owner) postings.

Nearly all signatures have a single owner, so one row per posting would be mostly overhead. Instead, postings are
packed into one row per signature bucket and batch before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from blotter.llm import ragged
from blotter.llm.texts import chunks

# Parallel 64-bit integer arrays of signatures and their owners.
Postings = tuple[np.ndarray, np.ndarray]

# Approximate number of postings a task holds in memory: one batch before the shuffle, one bucket after it.
POSTINGS_IN_MEMORY = 500_000

_MIN_BUCKETS = 256
_PACKED_COLUMNS = ("signatures", "owners")


def find_shared_postings(
    df: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    expected_count: float,
) -> DataFrame:
    """Return each (`signature`, `owner`) posting whose signature is shared, with the minimum owner as `leader`.

    `extract_postings` is called on chunks of `df`, which must have a `text` column, and should produce about
    `expected_count` postings in total.

    To limit skew, a signature with several owners within one batch is resolved in a bucket salted per batch. Only
    its minimum owner is also sent to the unsalted bucket, so a hot signature adds one posting per batch there.
    As a result, that owner is reported twice and is the leader of the batch's other owners.
    """
    num_buckets = max(_MIN_BUCKETS, math.ceil(expected_count / POSTINGS_IN_MEMORY))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for postings in (
            extract_postings(batch[chunk])
            for batch in batches
            for chunk in chunks(batch["text"])
        ):
            buffer.append(postings)
            num_buffered += len(postings[0])
            if num_buffered >= POSTINGS_IN_MEMORY:
                yield _pack_postings(buffer, num_buckets)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _pack_postings(buffer, num_buckets)

    # Sort deterministically: a retried task must build the same batches regardless of input row order.
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    packed_df = sorted_df.mapInArrow(
        pack_partition, "bucket bigint, signatures binary, owners binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "signature bigint, owner bigint, leader bigint"
    )


def _split(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[Postings, Postings, np.ndarray]:
    """Return each signature's leader posting, the distinct postings of shared signatures, and their leaders."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    starts, lengths = ragged.runs(signatures)
    leaders = owners[starts]
    repeated = np.flatnonzero(lengths > 1)
    candidate_owners = owners[ragged.concat_ranges(starts[repeated], lengths[repeated])]
    unique_owners, ranks = np.unique(candidate_owners, return_inverse=True)
    group_ids, ranks = np.divmod(
        np.unique(np.repeat(repeated, lengths[repeated]) * len(unique_owners) + ranks),
        max(len(unique_owners), 1),
    )
    group_starts, group_sizes = ragged.runs(group_ids)
    leaders[group_ids[group_starts]] = unique_owners[ranks[group_starts]]
    is_shared = np.repeat(group_sizes > 1, group_sizes)
    group_ids = group_ids[is_shared]
    ranks = ranks[is_shared]
    return (
        (signatures[starts], leaders),
        (signatures[starts[group_ids]], unique_owners[ranks]),
        leaders[group_ids],
    )


def _pack_postings(parts: list[Postings], num_buckets: int) -> pa.RecordBatch:
    leader_postings, shared_postings, _ = _split(
        *(np.concatenate(column).view(np.int64) for column in zip(*parts, strict=True))
    )
    signatures, owners = (
        np.concatenate(column)
        for column in zip(leader_postings, shared_postings, strict=True)
    )
    salts = np.repeat(
        [0, owners.sum()], [len(leader_postings[0]), len(shared_postings[0])]
    )
    bucket = (ragged.mix64(signatures + salts) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets - 1)
    )
    order = np.argsort(bucket, kind="stable")
    starts, counts = ragged.runs(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int64),
            "signatures": ragged.to_binary(signatures[order], counts),
            "owners": ragged.to_binary(owners[order], counts),
        }
    )


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    _, (signatures, owners), leaders = _split(
        *(ragged.from_binary(bucket[name], np.int64) for name in _PACKED_COLUMNS)
    )
    return pa.table({"signature": signatures, "owner": owners, "leader": leaders})
