"""Tests for the settings that limit the size of document batches sent to Python workers."""

import pyarrow as pa

from blotter.llm.memory import SMALL_BATCH_CONFIG, use_small_batches
from blotter.llm.texts import CHUNK_BYTES
from tests.builders import values


def test_arrow_batch_size_is_limited_to_about_one_chunk(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    use_small_batches(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 10000)) AS text"
    )
    assert (
        max(values(texts_df.mapInArrow(get_batch_sizes, "size bigint"), "size"))
        < 1.1 * CHUNK_BYTES
    )


def test_does_not_override_user_settings(spark, configure):
    configure(dict.fromkeys(SMALL_BATCH_CONFIG, "1000"))
    use_small_batches(spark)
    assert {spark.conf.get(name) for name in SMALL_BATCH_CONFIG} == {"1000"}
