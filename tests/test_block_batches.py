"""Tests that a worker receives blocks in bounded Arrow batches, regardless of partition size."""

import pyarrow as pa
from pyspark.sql import functions as F

from holdshort.operators.blocks import pack_blocks

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_pack_blocks_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def repeat_ids(ids):
        return [ids.repeat(100)]

    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    with pack_blocks(
        spark.range(50_000), ["id"], F.col("id"), 1, repeat_ids, 1000
    ) as blocks:
        batch_sizes = [
            n
            for (n,) in blocks.table.mapInArrow(
                get_batch_sizes, "n_bytes long"
            ).collect()
        ]
    assert sum(batch_sizes) > 40_000_000 and max(batch_sizes) < 6_000_000
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit
