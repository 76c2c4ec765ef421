"""Test that tasks receive text in size-bounded batches without data loss."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, repeat

from shelfcast.llm.tasks import (
    BATCH_BYTES_CONFIG_KEY,
    CHUNK_BYTES,
    ROW_OVERHEAD_BYTES,
    iter_chunks,
    map_batches,
    with_small_batches,
)
from tests.tables import settings


@pytest.mark.parametrize(
    ("sizes", "rows_per_chunk"),
    [
        ([], []),
        ([100] * 11, [11]),
        ([100] * 32, [11, 11, 10]),
        ([100, 50_000, 100], [2, 1]),
    ],
)
def test_chunks_are_balanced_and_preserve_all_values(sizes, rows_per_chunk):
    texts = [bytes([i]) * (size - ROW_OVERHEAD_BYTES) for i, size in enumerate(sizes)]
    chunks = list(
        iter_chunks(
            iter([pa.record_batch([pa.array(texts, pa.binary())], ["text"])]),
            chunk_bytes=1000,
        )
    )
    assert [len(chunk) for chunk in chunks] == rows_per_chunk
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def batch_sizes(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["size"])

    texts_df = spark.range(10_000, 12_000, numPartitions=1).select(
        repeat(col("id").cast("string"), 2_000)
    )
    return map_batches(texts_df, measure_batches, "size long")


@pytest.mark.parametrize(("chosen", "limit"), [(None, CHUNK_BYTES), ("1m", 1 << 20)])
def test_job_batch_size_defaults_to_chunk_size_unless_configured(spark, chosen, limit):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: chosen}):
        max_batch_bytes = max(
            row.size for row in with_small_batches(batch_sizes)(spark).collect()
        )
    assert max_batch_bytes == pytest.approx(limit, rel=0.05)


def test_map_batches_does_not_modify_session_config(spark):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: None}):
        batch_sizes(spark).collect()
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
