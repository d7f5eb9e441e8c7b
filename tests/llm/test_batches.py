"""Tests for the size limits on Arrow batches passed to Python workers."""

import resource
from pathlib import Path

import numpy as np
import pyarrow as pa

from crashcast.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    map_texts,
    slice_text_batches,
)
from tests.support import settings


def test_slice_exceeds_size_limit_by_at_most_one_row():
    texts = ["a" * n for n in (4, 4, 4, 30, 0, 1)]
    slices = slice_text_batches([pa.record_batch({"text": texts})], 10)
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_map_texts_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(0, 400, 1, 1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    sizes = [
        row.size
        for row in map_texts(
            texts_df, lambda batch: {"size": [batch.nbytes]}, "size long", 2**40
        ).collect()
    ]
    assert sum(sizes) > 40_000_000 and max(sizes) < 1.1 * BATCH_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: "1m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"


def test_fragmented_memory_is_released_after_last_slice():
    def get_rss_bytes():
        return (
            int(Path("/proc/self/statm").read_text().split()[1])
            * resource.getpagesize()
        )

    for _ in slice_text_batches([pa.record_batch({"text": ["a"]})]):
        arrays = [np.ones(60_000, np.uint8) for _ in range(2001)][::20]
        rss_before_release = get_rss_bytes()
    assert len(arrays) == 101 and get_rss_bytes() < rss_before_release - 60_000_000
