"""Tests that workers receive size-limited Arrow batches, even when a DataFrame is evaluated long after it is defined."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from mailstrata.llm.tasks import BATCH_BYTES, ARROW_BATCH_BYTES_CONF, map_batches

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_bound", [None, 1 << 20], ids=["unset", "set"])
def test_map_batches_limits_arrow_batch_size(spark, configure, own_bound):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [len(batch) * TEXT_BYTES]})

    max_bytes = own_bound or BATCH_BYTES
    configure({ARROW_BATCH_BYTES_CONF: max_bytes})
    if own_bound is None:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    texts_df = spark.range(200, numPartitions=1).select(
        repeat(lit("x"), TEXT_BYTES).alias("text")
    )
    batch_sizes = [
        row.n_bytes
        for row in map_batches(texts_df, measure_batches, "n_bytes bigint").collect()
    ]
    assert sum(batch_sizes) == 200 * TEXT_BYTES
    assert max(batch_sizes) == pytest.approx(max_bytes, abs=TEXT_BYTES)
