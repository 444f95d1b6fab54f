"""Find the highest-scoring candidate for each row by weighted attribute matching, without a pairwise join.

Rows from both sides are grouped by each combination of attributes. Every candidate in a group scores at least that
combination's total weight, so only the group's first candidate needs to be considered. The cost therefore scales
with the sum of the two row counts rather than their product.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target rows per hash bucket. Rows with the same join key always share a bucket.
ROWS_PER_BUCKET = 25_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_best_matches(
    probes: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    weights: Mapping[str, int],
    required_col: str,
    tiebreak_col: str,
    row_count: int,
) -> DataFrame:
    """Join each probe to its best candidate with the same join key `on`, adding the match score as `earned`.

    Both sides have a column for each attribute in `weights`, holding a scalar or an array; null means no value. An
    attribute adds its weight to the score when both sides share a value. Weights must be non-negative. A probe with
    `is_strict` set only accepts candidates that match on `required_col`. Ties go to the lowest `tiebreak_col`.

    Unmatched probes and the attribute columns are dropped. `row_count` is the approximate total row count of both
    sides; it only determines the number of buckets and does not affect the result.
    """
    probe_cols = [
        name for name in probes.columns if name not in (*weights, "is_strict")
    ]
    candidate_cols = [
        name for name in candidates.columns if name not in (*weights, *on)
    ]
    schema = StructType(
        [*probes.select(probe_cols).schema, *candidates.select(candidate_cols).schema]
    ).add("earned", "long")
    arrow_schema = to_arrow_schema(schema)

    def match_bucket(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (probe_table.num_rows and candidate_table.num_rows):
            return arrow_schema.empty_table()
        candidate_table = candidate_table.take(
            pc.array_sort_indices(
                candidate_table[tiebreak_col].combine_chunks(),
                null_placement="at_start",
            )
        )
        probe_idx, candidate_idx, scores = _BucketMatcher(
            probe_table, candidate_table, on, weights
        ).run(required_col)
        columns = [
            *probe_table.select(probe_cols).take(probe_idx).columns,
            *candidate_table.select(candidate_cols).take(candidate_idx).columns,
            scores,
        ]
        return pa.table(columns, names=arrow_schema.names)

    bucket = pmod(xxhash64(*on), row_count // ROWS_PER_BUCKET + 1)
    left, right = (
        df.withColumn("bucket", bucket).groupBy("bucket") for df in (probes, candidates)
    )
    return left.cogroup(right).applyInArrow(match_bucket, schema)


class _BucketMatcher:
    """Match probes to candidates within one bucket. Row IDs cover the candidates in order, then the probes."""

    def __init__(
        self,
        probes: pa.Table,
        candidates: pa.Table,
        on: Sequence[str],
        weights: Mapping[str, int],
    ) -> None:
        self._on = on
        self._points = weights
        self._candidates = candidates.num_rows
        self._codes = {
            name: _codes(candidates[name], probes[name]) for name in (*on, *weights)
        }
        self._is_strict = np.concatenate(
            [np.zeros(self._candidates, bool), probes["is_strict"].to_numpy()]
        )
        # Score and candidate packed into one integer, so the maximum picks the top score, then the earliest candidate.
        self._best = np.full(len(self._is_strict), -1)

    def run(self, required_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matched probes, the indices of their best candidates, and the scores."""
        row_ids = np.arange(len(self._best))
        group_ids = np.zeros_like(self._best)
        for name in self._on:
            row_ids, group_ids = self._split(row_ids, group_ids, name)
        optional_cols = [name for name in self._points if name != required_col]
        is_lenient = ~self._is_strict[row_ids]
        self._visit(row_ids[is_lenient], group_ids[is_lenient], 0, optional_cols)
        self._visit(
            *self._split(row_ids, group_ids, required_col),
            self._points[required_col],
            optional_cols,
        )
        probe_idx = np.flatnonzero(self._best[self._candidates :] >= 0)
        scores, reversed_idx = np.divmod(
            self._best[self._candidates + probe_idx], self._candidates
        )
        return probe_idx, self._candidates - 1 - reversed_idx, scores

    def _visit(
        self,
        row_ids: np.ndarray,
        group_ids: np.ndarray,
        score: int,
        remaining_cols: Sequence[str],
    ) -> None:
        """Update best matches with each group's first candidate, then recurse over combinations of `remaining_cols`."""
        if not len(row_ids):
            return
        first_candidate = np.full(group_ids.max() + 1, self._candidates)
        np.minimum.at(first_candidate, group_ids, row_ids)
        np.maximum.at(
            self._best,
            row_ids,
            (score + 1) * self._candidates - 1 - first_candidate[group_ids],
        )
        for next_idx, name in enumerate(remaining_cols, 1):
            self._visit(
                *self._split(row_ids, group_ids, name),
                score + self._points[name],
                remaining_cols[next_idx:],
            )

    def _split(
        self, row_ids: np.ndarray, group_ids: np.ndarray, column: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the groups by each value of `column`, keeping subgroups that contain both probes and candidates."""
        codes = self._codes[column].take(row_ids)
        parent_idx = pc.list_parent_indices(codes).to_numpy()
        keys = pa.array(
            group_ids[parent_idx].astype(np.int64) << 32 | codes.flatten().to_numpy()
        ).dictionary_encode()
        row_ids = row_ids[parent_idx]
        group_ids = keys.indices.to_numpy()
        has_side = np.zeros((2, len(keys.dictionary)), bool)
        has_side[(row_ids < self._candidates).astype(np.intp), group_ids] = True
        has_both_sides = has_side.all(axis=0)[group_ids]
        return row_ids[has_both_sides], group_ids[has_both_sides]


def _codes(*columns: pa.ChunkedArray) -> pa.ListArray:
    """Concatenate and dictionary-encode the columns, returning a list of integer codes per row."""
    counts, values = [[0]], []
    for column in (chunked.combine_chunks() for chunked in columns):
        is_array = pa.types.is_list(column.type)
        counts.append(
            (
                column.value_lengths().fill_null(0) if is_array else column.is_valid()
            ).to_numpy(False)
        )
        values.append(column.flatten() if is_array else column.drop_null())
    codes = pa.concat_arrays(values).dictionary_encode().indices
    return pa.ListArray.from_arrays(np.concatenate(counts).cumsum(), codes)
