"""Train linear models by parameter mixing: each task trains on one shard, and the results are averaged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from blotter.llm.columns import broadcast_model
from blotter.llm.texts import chunks
from blotter.storage.scratch import checkpoint

# Updates the parameters in place from a chunk of examples.
Learner = Callable[[np.ndarray, pa.RecordBatch], None]

MAX_SHARDS = 8

# Averaging helps only if each shard has enough training examples.
MIN_SHARD_EXAMPLES = 500


def shard_count(num_examples: int) -> int:
    """Return the number of shards to use for a sample of the given size."""
    return max(1, min(MAX_SHARDS, num_examples // MIN_SHARD_EXAMPLES))


def train(
    examples: DataFrame,
    num_shards: int,
    parameters: np.ndarray,
    update_fn: Learner,
    epochs: int,
) -> np.ndarray:
    """Train `parameters` on a bounded sample of (`text`, `label`), averaging across shards after every epoch.

    Examples are partitioned and sorted by hash, so the result does not depend on input order or partitioning.
    Spark sums the per-shard deltas, so only one sparse update is collected. Empty input produces no updates.
    """
    parameters = parameters.astype(np.float32)
    row_hash = xxhash64("text", "label")
    sharded = checkpoint(
        examples.repartitionById(
            num_shards, pmod(row_hash, num_shards).cast("int")
        ).sortWithinPartitions(row_hash)
    )
    for _ in range(epochs):
        deltas = sharded.mapInArrow(
            _make_epoch_trainer(broadcast_model(sharded, parameters), update_fn),
            "place bigint, change float",
        )
        totals = (
            deltas.groupBy("place")
            .agg(F.sum("change").cast("float").alias("change"))
            .toArrow()
        )
        parameters.flat[totals["place"].to_numpy()] += (
            totals["change"].to_numpy() / num_shards
        )
    return parameters


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _make_epoch_trainer(
    initial_parameters: Broadcast, update_fn: Learner
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = initial_parameters.value.copy()
        for batch in batches:
            for chunk in chunks(batch["text"]):
                update_fn(parameters, batch[chunk])
        deltas = (parameters - initial_parameters.value).ravel()
        indices = np.flatnonzero(deltas)
        yield pa.record_batch({"place": indices, "change": deltas[indices]})

    return train_shard
