"""Utilities for running NumPy code over Arrow batches whose size is bounded regardless of text length."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES = 6 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a serializable function that builds a record batch with this schema from named arrays or lists."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda cols: pa.record_batch(
        [to_array(cols[field.name], field.type) for field in pa_schema], pa_schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and by default a batch contains 10,000 texts.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS from Arrow's allocator and from the C allocator used by NumPy.

    An executor keeps several Python workers per core, and each would otherwise retain its peak memory while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request a full garbage collection on the executors, so their JVMs release unused heap to the OS.

    Otherwise, a heap grown by earlier shuffles stays large and leaves little memory for Python workers.
    """
    n_tasks = spark.sparkContext.defaultParallelism
    spark.range(0, n_tasks, 1, n_tasks).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so each slice's ``text`` exceeds ``slice_bytes`` by at most one row.

    Freed memory is released after the last slice has been processed.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
        ):
            yield batch.slice(start, end - start)
    release_memory()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to size-bounded slices of rows. The ``text`` column must not contain nulls."""
    limit_arrow_batch_size(df.sparkSession)
    build_batch = batch_builder(schema)
    return df.mapInArrow(
        lambda batches: map(
            build_batch, map(func, slice_text_batches(batches, slice_bytes))
        ),
        schema,
    )


def map_texts_per_task(
    df: DataFrame,
    func_factory: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_texts``, but create a memory-intensive function per task so idle workers do not retain it."""
    limit_arrow_batch_size(df.sparkSession)
    build_batch = batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, map(func_factory(), slice_text_batches(batches)))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group of rows. Keys must be integers, and the caller must bound the group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. The partition count is explicit
    because Spark would coalesce partitions by byte size, which does not reflect a group's processing cost.
    """
    build_batch = batch_builder(schema)

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_bounds(*key_columns)):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for _, group in groupby(split_by_key(batches), key=lambda run: run[0]):
            buffer.append(
                build_batch(func(pa.Table.from_batches([batch for _, batch in group])))
            )
            buffered_bytes += buffer[-1].nbytes + 1024
            if buffered_bytes > SLICE_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        yield from [pa.concat_batches(buffer)] if buffer else []
        release_memory()

    return (
        repartition_by_keys(df, keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the keys into exactly ``spark.sql.shuffle.partitions`` partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the total length."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the array slices between consecutive offsets as binary values, without copying the data."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to one binary value."""
    return to_binary_array(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def binary_to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length binary values to the rows of a matrix."""
    return flatten_bytes(values)[0].reshape(len(values), -1)


def lists_to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length numeric lists to the rows of a matrix."""
    return pc.list_flatten(values).to_numpy().reshape(len(values), -1)
