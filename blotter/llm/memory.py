"""Helpers for limiting executor memory usage across consecutive operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from blotter.llm.texts import CHUNK_BYTES

# Spark's default batch sizes suit narrow rows. With documents, a batch holds tens of megabytes and is copied several
# times on the way to Python, partly off-heap. Tasks process one chunk at a time anyway.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply `SMALL_BATCH_CONFIG` to the session without overriding explicitly set values."""
    for key, value in SMALL_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def release_unused_memory() -> None:
    """Return memory freed by this Python worker's earlier tasks to the OS. Each allocator retains its own pool."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
