"""Mix sources to target weights using Sainte-Lague apportionment.

Each source's documents are concatenated in a seeded order, once per epoch, and the resulting word stream is split
into equal-sized blocks. Output blocks are allocated to sources by highest quotient. Consecutive output blocks form
a shard, so every shard has a whole number of blocks from each source and is itself close to the target mix.
A source fills its allocation with consecutive blocks of its stream: the seed determines which text is selected, and
documents are split only at the end of a shard or of the mix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from blotter.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from blotter.llm.columns import collect_at_most, with_row_key
from blotter.llm.texts import WORD_PATTERN
from blotter.operators.frames import local_frame
from blotter.operators.joins import join_group_attributes, broadcast_if_small
from blotter.operators.ranking import rank_within_groups
from blotter.storage.scratch import checkpoint

# One row per source is collected and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

# Blocks are sized so that every target spans at least this many, which keeps rounding error within 0.5%.
MIN_BLOCKS_PER_SOURCE = 200


@dataclass(frozen=True)
class Apportionment:
    """The allocation of each source's blocks to shards. `targets` and `supplies` are word counts per source."""

    targets: np.ndarray
    supplies: np.ndarray
    block_words: int
    shard_blocks: int

    @classmethod
    def of(
        cls,
        targets: list[float],
        capacities: list[int],
        block_words: int,
        shard_words: int,
    ) -> Apportionment:
        """Build an apportionment, reducing `block_words` if the smallest positive target requires it."""
        min_target = min((target for target in targets if target > 0), default=0)
        block_words = max(1, min(block_words, int(min_target // MIN_BLOCKS_PER_SOURCE)))
        return cls(
            np.array(targets),
            np.array(capacities, np.int64),
            block_words,
            max(1, shard_words // block_words),
        )

    @property
    def blocks(self) -> int:
        """The total number of blocks in the mix."""
        return round(self.targets.sum() / self.block_words)

    @property
    def shards(self) -> int:
        """The number of shards. Only the last may be partially filled."""
        return math.ceil(self.blocks / self.shard_blocks)

    def seats_before(self, shard: int) -> np.ndarray:
        """Return the number of blocks each source contributes to all shards before `shard`."""
        max_blocks = -(-self.supplies // self.block_words)
        return allocate_sainte_lague(
            self.targets, min(shard * self.shard_blocks, self.blocks), max_blocks
        )


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct `source` values in code point order, nulls last."""
    names = [
        name
        for (name,) in collect_at_most(
            docs.select("source").distinct(), MAX_SOURCES, "sources"
        )
    ]
    return sorted(names, key=_nulls_last_key)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_words: int = 1 << 24,
    seed: int = 0,
) -> DataFrame:
    """Assign word spans of the documents to the shards of the mix.

    The mix has `budget` times the word count of `docs`, divided among `source` values by `weights`. No source is
    read more than `max_epochs` times; any shortfall is redistributed to the others. Sources without a weight
    contribute nothing, and null is treated as a regular source.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and
    `spans`, a list of (`epoch`, `shard`, `start` word, `words`). A row's `position` within its source is determined by
    `sort_key`, which is derived from the row and `seed`. A null or blank text has size 0 and no spans. Duplicate rows
    are treated as separate documents. The result does not depend on row order or partitioning.
    """
    if (
        min(max_epochs, block_words, shard_words) < 1
        or min([budget, *weights.values()]) < 0
    ):
        raise ValueError(
            "epochs and sizes must be positive, and the budget and weights must not be negative"
        )
    word_count = (
        zeroifnull(regexp_count("row.text", lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = checkpoint(
        with_row_key(docs).select(
            _sort_key(lit(seed)), "row.doc_id", "row.source", word_count
        )
    )
    source_sizes = dict(
        collect_at_most(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    names = sorted(source_sizes, key=_nulls_last_key)
    capacities = [max_epochs * source_sizes[name] for name in names]
    targets = allocate_capped_shares(
        budget * sum(source_sizes.values()),
        [weights.get(name, 0) for name in names],
        capacities,
    )
    apportionment = Apportionment.of(targets, capacities, block_words, shard_words)

    sources = local_frame(
        docs.sparkSession,
        "source_no bigint, name string, source_size bigint, target double",
        [
            (source_no, name, source_sizes[name], targets[source_no])
            for source_no, name in enumerate(names)
        ],
    )
    docs_with_source = doc_sizes.join(
        broadcast(sources), equal_null("source", "name")
    ).drop("name")
    ranked = rank_within_groups(
        docs_with_source,
        ["source_no"],
        ["sort_key.draw", "sort_key.row_key"],
        weight="size",
    )
    quotas = shard_quotas(docs.sparkSession, apportionment).join(
        broadcast(sources), "source_no"
    )
    spans = _compute_shard_spans(ranked, quotas, apportionment, max_epochs)
    return (
        ranked.join(spans, ["source_no", "position"], "left")
        .withColumns({"spans": coalesce("spans", array()), "seed": lit(seed)})
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "spans",
            "position",
            "sort_key",
            "seed",
        )
    )


def shard_quotas(spark: SparkSession, apportionment: Apportionment) -> DataFrame:
    """Return the `first_block` and number of `blocks` for each `shard` and contributing `source_no`."""

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts = apportionment.seats_before(shard)
                ends = apportionment.seats_before(shard + 1)
                source_ids = np.flatnonzero(ends > starts)
                columns = [
                    np.full(len(source_ids), shard),
                    source_ids,
                    starts[source_ids],
                    (ends - starts)[source_ids],
                ]
                yield pa.record_batch(
                    columns, names=["shard", "source_no", "first_block", "blocks"]
                )

    schema = "shard bigint, source_no bigint, first_block bigint, blocks bigint"
    return spark.range(apportionment.shards).mapInArrow(compute_quotas, schema)


def words_taken() -> Column:
    """Return the total word count of a document's planned `spans`, including repeats."""
    return aggregate(
        "spans", lit(0).cast("bigint"), lambda total, span: total + span["words"]
    )


def materialize_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as many times as specified by `plan`, which must be the full plan for `docs`.

    Texts are never truncated: the document at a source's cutoff is included if at least half of it is selected.
    Documents before the cutoff appear once more than the rest. One cutoff row per source therefore determines all
    repeat counts, which avoids shuffling the texts.
    """
    repeat_count = F.round(words_taken() / col("size")).cast("int").alias("times")
    doc_repeats = checkpoint(
        plan.filter("size > 0").select(
            "source", "seed", "position", "sort_key", repeat_count
        )
    )
    cutoffs = checkpoint(
        doc_repeats.groupBy("source", "seed").agg(
            F.min(struct("times", "sort_key")).alias("end")
        )
    )
    keyed_docs = (
        with_row_key(docs.filter(col("text").rlike(WORD_PATTERN)))
        .join(broadcast(cutoffs), equal_null("row.source", "source"))
        .select("row", "end", _sort_key(col("seed")))
    )
    num_copies = col("end.times") + (col("sort_key") < col("end.sort_key")).cast("int")
    mixed = keyed_docs.select("row", explode(array_repeat(lit(0), num_copies))).select(
        "row.*"
    )

    # Duplicate rows share a sort key. If the cutoff falls among them, those before it need one extra copy.
    needs_extra_copy = (col("sort_key") == col("end.sort_key")) & (
        col("times") > col("end.times")
    )
    extra_copies = doc_repeats.join(
        broadcast(cutoffs.select("end")), needs_extra_copy, "left_semi"
    ).select("sort_key", "position")
    if extra_copies.isEmpty():
        return mixed
    cutoff_docs = (
        keyed_docs.filter("sort_key = end.sort_key")
        .drop("end")
        .dropDuplicates(["sort_key"])
    )
    return mixed.union(
        join_group_attributes(
            extra_copies, cutoff_docs, ["sort_key"], spread_by=["position"]
        ).select("row.*")
    )


def _sort_key(seed: Column) -> Column:
    """Build a seeded sort key for the output of `with_row_key`. Columns other than the ID and text only break ties."""
    return struct(
        xxhash64(seed, "row.doc_id", "row.text").alias("draw"), "row_key"
    ).alias("sort_key")


def _nulls_last_key(name: str | None) -> tuple[bool, str]:
    return name is None, name or ""


def _compute_shard_spans(
    ranked: DataFrame, quotas: DataFrame, apportionment: Apportionment, max_epochs: int
) -> DataFrame:
    """Intersect document ranges with shard quota ranges in each source's word stream.

    The stream is split into bins of about one quota each, turning the range join into an equi-join on small bins.
    """
    bin_size = greatest(
        ceil(col("target") / max(apportionment.shards, 1)),
        lit(apportionment.block_words),
    )

    def get_bin(word_offset: Column) -> Column:
        return floor(word_offset / bin_size)

    def explode_bins(start_col: str, end_col: str) -> Column:
        return explode(
            sequence(get_bin(col(start_col)), get_bin(col(end_col) - 1))
        ).alias("stretch")

    quota_ranges = (
        quotas.withColumn("quota_start", col("first_block") * apportionment.block_words)
        .withColumn(
            "quota_end", col("quota_start") + col("blocks") * apportionment.block_words
        )
        .select(
            "source_no",
            "shard",
            "quota_start",
            "quota_end",
            explode_bins("quota_start", "quota_end"),
        )
    )
    doc_ranges = (
        ranked.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "doc_end", col("epoch") * col("source_size") + col("running_weight")
        )
        .withColumn("doc_start", col("doc_end") - col("size"))
        .select("*", explode_bins("doc_start", "doc_end"))
    )
    start = greatest("doc_start", "quota_start")
    end = least("doc_end", "quota_end")
    span = struct(
        "epoch",
        "shard",
        (start - col("doc_start")).alias("start"),
        (end - start).alias("words"),
    )
    return (
        doc_ranges.join(broadcast_if_small(quota_ranges), ["source_no", "stretch"])
        .filter((start < end) & (get_bin(start) == col("stretch")))
        .groupBy("source_no", "position")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
