"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the bits that were set at least twice. The second pass probes it: a hash
with any unset bit is unique, so its row skips the shuffle. The remaining rows are grouped by their full SHA-256
digest, so a false positive costs an extra shuffled row but never affects the result.

On large inputs a filter of all hashes does not fit in one task, so it is partitioned across tasks that each report only
repeated hashes. Either way the broadcast size is bounded, and the number of jobs does not grow with the row count.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    substring,
    xxhash64,
)

from crashcast.llm.batches import (
    batch_builder,
    matrix_to_binary,
    limit_arrow_batch_size,
    binary_to_matrix,
    flatten_bytes,
)
from crashcast.llm.corpus import adaptive_join, texts, text_or_empty
from crashcast.llm.words import mix64
from crashcast.operators.ranking import top_n_per_group
from crashcast.workspace import materialize

# Gives a false positive rate of about 1 in 300, i.e. unique rows that are shuffled anyway.
BITS_PER_ROW = 12
N_HASH_FUNCTIONS = 6
BLOCK_BYTES = 32 << 10
FILTER_BYTES = 64 << 20
# Each build task emits a full filter, so the task count must not grow with the row count.
FILTER_BUILD_TASKS = 8
# Length of the digest prefix used as the Bloom filter key.
KEY_BYTES = 8


def _text_digest(spark: SparkSession) -> Column:
    """Return the SHA-256 digest of the ASCII-lowercased text."""
    limit_arrow_batch_size(spark)

    def hash_texts(text: pa.Array) -> pa.Array:
        encoded = text.cast(pa.large_binary())
        return pa.array(
            [hashlib.sha256(value.as_py().lower()).digest() for value in encoded],
            pa.binary(),
        )

    return arrow_udf(hash_texts, "binary")(text_or_empty()).alias("digest")


def _digest_prefix_key() -> Column:
    return substring("digest", 1, KEY_BYTES).alias("key")


def _keys_to_uint64(keys: pa.Array) -> np.ndarray:
    return flatten_bytes(keys)[0].view("<u8")


def _bit_positions(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute each key's Bloom filter bit positions by double hashing."""
    hashes = mix64(keys)[:, None]
    return (
        (hashes + mix64(hashes) * np.arange(N_HASH_FUNCTIONS, dtype=np.uint64))
        % (8 * n_bytes)
    ).astype(np.int64)


def _test_bits(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _set_bits(bitmap: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, bits >> 3, (1 << (bits & 7)).astype(np.uint8))


def _build_single_filter(keys: DataFrame, n_blocks: int) -> np.ndarray:
    """Build the first-pass filter from materialized keys by merging per-task filters block by block."""
    partial_schema = "block int, once binary, twice binary"
    merged_schema = "block int, twice binary"
    build_partial = batch_builder(partial_schema)
    build_merged = batch_builder(merged_schema)

    def insert_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, n_blocks, BLOCK_BYTES), np.uint8)
        for batch in batches:
            bits, counts = np.unique(
                _bit_positions(_keys_to_uint64(batch["key"]), seen.size),
                return_counts=True,
            )
            _set_bits(
                repeated.ravel(), bits[(counts > 1) | _test_bits(seen.ravel(), bits)]
            )
            _set_bits(seen.ravel(), bits)
        yield build_partial(
            {
                "block": np.arange(n_blocks),
                "once": matrix_to_binary(seen),
                "twice": matrix_to_binary(repeated),
            }
        )

    def merge_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, BLOCK_BYTES), np.uint8)
        for batch in batches:
            for task_seen, task_repeated in zip(
                binary_to_matrix(batch["once"]), binary_to_matrix(batch["twice"])
            ):
                repeated |= task_repeated | (seen & task_seen)
                seen |= task_seen
        yield build_merged({"block": [key[0].as_py()], "twice": [repeated.tobytes()]})

    partial_filters = keys.coalesce(FILTER_BUILD_TASKS).mapInArrow(
        insert_keys, partial_schema
    )
    blocks = partial_filters.groupBy("block").applyInArrow(merge_blocks, merged_schema)
    bitmap = np.zeros((n_blocks, BLOCK_BYTES), np.uint8)
    for block, data in blocks.collect():
        bitmap[block] = np.frombuffer(data, np.uint8)
    return bitmap.reshape(1, -1)


def _build_partitioned_filter(
    keys: DataFrame, n_partitions: int, seen_bytes: int, repeated_bytes: int
) -> np.ndarray:
    """Build the first-pass filter for large inputs. Each partition tracks seen keys and returns a filter of repeats.

    Keys are deduplicated per batch before the shuffle, so a heavily duplicated key does not skew its partition.
    """
    key_schema = "part int, key long, again boolean"
    filter_schema = "part int, repeated binary"
    build_keys = batch_builder(key_schema)
    build_filter = batch_builder(filter_schema)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, counts = np.unique(
                _keys_to_uint64(batch["key"]), return_counts=True
            )
            yield build_keys(
                {
                    "part": distinct % n_partitions,
                    "key": distinct.view(np.int64),
                    "again": counts > 1,
                }
            )

    def find_repeated_keys(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(seen_bytes, np.uint8)
        repeated = np.zeros(repeated_bytes, np.uint8)
        for batch in batches:
            hashes = batch["key"].to_numpy().view(np.uint64)
            distinct, counts = np.unique(
                np.append(hashes, hashes[batch["again"].to_numpy(False)]),
                return_counts=True,
            )
            bits = _bit_positions(distinct, seen_bytes)
            _set_bits(
                repeated,
                _bit_positions(
                    distinct[(counts > 1) | _test_bits(seen, bits).all(1)],
                    repeated_bytes,
                ),
            )
            _set_bits(seen, bits)
        yield build_filter(
            {"part": [group_key[0].as_py()], "repeated": [repeated.tobytes()]}
        )

    filters = (
        keys.mapInArrow(partition_keys, key_schema)
        .groupBy("part")
        .applyInArrow(find_repeated_keys, filter_schema)
    )
    bitmap = np.zeros((n_partitions, repeated_bytes), np.uint8)
    for partition, data in filters.collect():
        bitmap[partition] = np.frombuffer(data, np.uint8)
    return bitmap


def _probe_filter(hashed: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Add ``may_repeat`` by probing the filter (the second pass). ``bitmap`` has one row per filter partition."""
    broadcast_bitmap, (n_partitions, n_bytes) = (
        hashed.sparkSession.sparkContext.broadcast(bitmap.ravel()),
        bitmap.shape,
    )

    def may_repeat(keys: pa.Array) -> pa.Array:
        hashes = _keys_to_uint64(keys)
        offsets = (hashes % n_partitions).astype(np.int64) * 8 * n_bytes
        return pa.array(
            _test_bits(
                broadcast_bitmap.value,
                offsets[:, None] + _bit_positions(hashes, n_bytes),
            ).all(1)
        )

    return hashed.withColumn(
        "may_repeat", arrow_udf(may_repeat, "boolean")(_digest_prefix_key())
    )


def flag_duplicate_candidates(
    hashed: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Add ``may_repeat``, which is true for every row with a duplicate ``digest``, plus a few false positives.

    The rows themselves are neither shuffled nor materialized. The broadcast filter is capped at about ``filter_bytes``.
    Allow ``BITS_PER_ROW`` for each distinct duplicated digest; a smaller filter raises the false positive rate.
    """
    keys = materialize(hashed.select(_digest_prefix_key()))
    required_bytes = math.ceil(max(keys.count(), 1) * BITS_PER_ROW / 8)
    if required_bytes <= filter_bytes:
        return _probe_filter(
            hashed, _build_single_filter(keys, math.ceil(required_bytes / BLOCK_BYTES))
        )
    n_partitions = FILTER_BUILD_TASKS * math.ceil(required_bytes / filter_bytes)
    seen_bytes, repeated_bytes = (
        math.ceil(n_bytes / n_partitions) for n_bytes in (required_bytes, filter_bytes)
    )
    return _probe_filter(
        hashed,
        _build_partitioned_filter(keys, n_partitions, seen_bytes, repeated_bytes),
    )


def exact_duplicates(docs: DataFrame, *, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and text ``digest``.

    Texts are compared after ASCII lowercasing; null text is treated as empty, and long texts are hashed in full. Each
    group retains its largest id, or a null id only if it has no other. Duplicate rows each count towards the group
    size and get the same result. Empty input gives empty output, and other columns are ignored.
    """
    hashed = materialize(texts(docs).select("doc_id", _text_digest(docs.sparkSession)))
    flagged = flag_duplicate_candidates(hashed, filter_bytes)
    unique_docs = flagged.filter("NOT may_repeat").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates = materialize(flagged.filter("may_repeat"))
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = adaptive_join(
        candidates, materialize(groups), ["digest"], spread_by=["doc_id"]
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return unique_docs.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, returning the row that ``exact_duplicates`` retains with all its columns unchanged.

    Ties on id are broken by a hash of the original text.
    """
    columns = struct("*").alias("row"), _text_digest(docs.sparkSession)
    flagged = flag_duplicate_candidates(docs.select(*columns), filter_bytes)
    # Rehash the few candidates, because keeping their digests would require a second Python worker per task.
    candidates = materialize(flagged.filter("may_repeat").select("row.*")).select(
        *columns
    )
    deduplicated = top_n_per_group(
        candidates, ["digest"], [desc_nulls_last("row.doc_id"), xxhash64("row.text")], 1
    )
    return (
        flagged.filter("NOT may_repeat")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
