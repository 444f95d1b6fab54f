"""Bloom filtering to identify rows that cannot match in a join, without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from blotter.operators.frames import collect_sorted_list
from blotter.operators.joins import get_broadcast_limit
from blotter.storage.scratch import checkpoint, checkpoint_measured

# Each key sets bits in a single 64-bit word of the filter. These values give a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4

_WORDS_PER_BLOCK = 64
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK + 64


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose join key may be in `keys` and rows whose key definitely is not. Matching is null-safe.

    The keys are broadcast as a Bloom filter that uses under two bytes per key and is capped at the broadcast limit.
    Exceeding its capacity only adds false positives to the first output. `keys` is computed once; each output scans
    `df` separately.
    """
    max_blocks = get_broadcast_limit(df) // _BYTES_PER_BLOCK
    if max_blocks < 1:
        return df, df.limit(0)
    key_hash = xxhash64(*on)
    hashes, metrics = checkpoint_measured(
        keys.select(key_hash.alias("hash")), count=count("*")
    )
    num_blocks = min(
        metrics["count"] // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1, max_blocks
    )
    num_words = num_blocks * _WORDS_PER_BLOCK
    bloom_filter = checkpoint(
        hashes.select(
            pmod("hash", num_words).alias("word"), _bits(xxhash64("hash")).alias("bits")
        )
        .union(df.sparkSession.range(num_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy((col("word") % num_blocks).alias("filter_block"))
        .agg(collect_sorted_list(col("bits"), ["word"]).alias("filter_words"))
    )
    word_idx = pmod(key_hash, num_words)
    mask = _bits(xxhash64(key_hash))
    joined = df.join(
        broadcast(bloom_filter), word_idx % num_blocks == col("filter_block")
    )
    might_contain = (
        get("filter_words", (word_idx / num_blocks).cast("int")).bitwiseAND(mask)
        == mask
    )
    return joined.filter(might_contain).select(*df.columns), joined.filter(
        ~might_contain
    ).select(*df.columns)


def _bits(key_hash: Column) -> Column:
    """Build a 64-bit mask, using consecutive 6-bit slices of the hash as bit positions."""
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
