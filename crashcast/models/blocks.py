"""Training rows packed into blocks of bounded size for iterative estimators.

Rows are shuffled into blocks once by key hash, so every block is a uniform sample regardless of data skew.
Each training pass is one Spark job: every task processes its block, and the partial results are summed by tree
aggregation. Blocks are checkpointed as well as cached, so losing an executor costs only a re-read.
"""

import gc
import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from crashcast.functions.draws import RANDOM_BITS, draw, random_uniform_batch
from crashcast.functions.vectors import to_matrix
from crashcast.schema import SEED
from crashcast.workspace import materialize

Arrays = dict[str, np.ndarray]
BlockFunction = Callable[[int, Arrays], Arrays]

# Number of rows a neural network trains on sequentially, regardless of dataset size.
BLOCK_ROWS = 1 << 16
MIN_PARTITION_ROWS = 1 << 11
MAX_PARTITION_ROWS = 1 << 18
# Maximum number of partial results summed by one task.
FAN_IN = 32
# Maximum number of partial results collected per pass. Each can be as large as a model, and there are many passes.
MAX_COLLECTED = 2

_SCHEMA = "block int, payload binary"
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_UPDATES_PER_CHECKPOINT = 20


def encode(arrays: Arrays) -> bytes:
    """Serialize named arrays to bytes in NumPy's native format, without pickling."""
    buffer = io.BytesIO()
    for array in (np.array(list(arrays)), *arrays.values()):
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def decode(payload: bytes) -> Arrays:
    """Deserialize named arrays written by ``encode``."""
    buffer = io.BytesIO(payload)
    return {name: np.load(buffer) for name in np.load(buffer).tolist()}


def partition_count(n_rows: int) -> int:
    """Return a partition count that bounds the rows per partition, independent of cluster size."""
    return max(
        math.ceil(
            n_rows
            / min(max(32 * math.sqrt(n_rows), MIN_PARTITION_ROWS), MAX_PARTITION_ROWS)
        ),
        1,
    )


def shuffle_deterministically(
    rows: DataFrame, key: Sequence[str], n_rows: int, seed: int = SEED
) -> DataFrame:
    """Shuffle rows pseudorandomly based only on their keys, count and the seed, not on the input partitioning."""
    shuffle_key = draw(key, seed, "shuffle")
    return rows.repartition(partition_count(n_rows), shuffle_key).sortWithinPartitions(
        shuffle_key
    )


def exclude_imports_from_gc() -> None:
    """Freeze existing objects so that the garbage collector skips them.

    Spark runs GC after every Python task, and scanning all loaded modules takes longer than a short task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _serialize_block(block: int, arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": pa.array([block], pa.int32()), "payload": [encode(arrays)]}
    )


def _sum_partials(partials: Iterable[tuple[int, Arrays]]) -> Arrays:
    """Sum partial results in block order, so that floating-point rounding does not depend on task completion order."""
    total = {}
    for _, arrays in sorted(partials, key=itemgetter(0)):
        for name, array in arrays.items():
            if name in total:
                total[name] += array
            else:
                total[name] = np.array(array, np.float64)
    return total


@dataclass(frozen=True)
class Blocks:
    """Cached ``(block id, arrays)`` pairs. Use as a context manager, or call ``release`` when done.

    Blocks are cached as a Python RDD, because a cached DataFrame would convert every block to Arrow on every pass.
    """

    spark: SparkSession
    arrays: RDD[tuple[int, Arrays]]
    n_rows: int
    n_blocks: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        columns: Mapping[str, Column],
        *,
        n_rows: int | None = None,
        block_rows: int = BLOCK_ROWS,
        seed: int = SEED,
    ) -> "Blocks":
        """Pack the named expressions into blocks: numeric columns become vectors and array columns become matrices.

        Each row also gets a ``ticket``, a hash of its key. Every block holds about ``block_rows`` rows except the
        last, which holds the remainder, so adding a row changes the block assignment only slightly.
        """
        n_rows = rows.count() if n_rows is None else n_rows

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            table = pa.Table.from_batches(batches)
            arrays = {
                name: (
                    to_matrix(column)
                    if pa.types.is_list(column.type)
                    else column.to_numpy()
                )
                for name, column in zip(table.column_names, table.columns)
            }
            yield _serialize_block(TaskContext.get().partitionId(), arrays)

        shuffle_key = draw(key, seed, "shuffle").alias("ticket")
        n_blocks = max(math.ceil(n_rows / block_rows), 1)
        projected_df = rows.select(
            shuffle_key, *(expr.alias(name) for name, expr in columns.items())
        )
        block_id = (col("ticket") * (n_rows / block_rows / 2**RANDOM_BITS)).cast("int")
        partitioned_df = projected_df.repartitionById(
            n_blocks, block_id
        ).sortWithinPartitions("ticket")
        blocks_df = materialize(partitioned_df.mapInArrow(pack_partition, _SCHEMA))
        arrays = blocks_df.rdd.map(lambda row: (row.block, decode(row.payload)))
        return cls(rows.sparkSession, arrays.persist(_STORAGE_LEVEL), n_rows, n_blocks)

    def repeated(self, n_copies: int) -> "Blocks":
        """Replicate each block, with one partition per copy. Copy ``c`` of block ``b`` gets id ``b * n_copies + c``."""
        if n_copies == 1:
            return self
        copies = self.arrays.flatMap(
            lambda block: [
                (block[0] * n_copies + copy, block[1]) for copy in range(n_copies)
            ]
        )
        return replace(
            self,
            arrays=copies.partitionBy(self.n_blocks * n_copies, int),
            n_blocks=self.n_blocks * n_copies,
        )

    def checksums(self) -> list[float]:
        """Return the row count and each column's weighted sum, using pseudorandom weights derived from the row keys.

        These detect sign flips and values swapped between rows but, unlike a hash, tolerate rounding differences.
        """

        def compute_weighted_sums(_: int, arrays: Arrays) -> Arrays:
            weights = 2 * random_uniform_batch(arrays.pop("ticket"), 0) - 1
            return {name: weights @ values for name, values in arrays.items()}

        return np.hstack(
            [self.n_rows, *self.total(compute_weighted_sums).values()]
        ).tolist()

    def total(self, func: BlockFunction) -> Arrays:
        """Sum the results of ``func`` over all blocks by tree aggregation. Return an empty dict if there are no rows."""
        if not self.n_rows:
            return {}
        partials = self.apply(func)
        n_partials = self.n_blocks
        while n_partials > MAX_COLLECTED:
            n_partials = math.ceil(n_partials / FAN_IN)
            grouped = partials.partitionBy(n_partials, int)
            partials = grouped.mapPartitionsWithIndex(
                lambda index, partition: [(index, _sum_partials(partition))]
            )
        return _sum_partials(partials.collect())

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self.arrays.unpersist()

    def apply(self, func: BlockFunction) -> RDD[tuple[int, Arrays]]:
        """Apply ``func`` to each block and return an RDD of ``(block id, result)`` pairs."""

        def apply_to_block(block: tuple[int, Arrays]) -> tuple[int, Arrays]:
            exclude_imports_from_gc()
            return block[0], func(*block)

        return self.arrays.map(apply_to_block)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


class Updatable:
    """Blocks whose arrays are updated iteratively. ``arrays`` holds the current state of each block.

    Each state is cached and each task processes several blocks, which suits estimators that make many short passes.
    """

    def __init__(self, source: Blocks, init_func: BlockFunction):
        n_cores = source.spark.sparkContext.defaultParallelism
        n_tasks = min(
            source.n_blocks, n_cores * math.ceil(source.n_blocks / (n_cores * FAN_IN))
        )
        self.arrays: RDD[Arrays] = (
            source.apply(init_func).partitionBy(n_tasks, int).values()
        )
        self._cached, self._n_updates = [], 0

    def update(self, update_func: Callable[[Arrays], Arrays]) -> None:
        """Lazily merge the arrays from ``update_func`` into each block. The next pass computes them from the previous state."""
        self.arrays = self.arrays.map(lambda block: block | update_func(block)).persist(
            _STORAGE_LEVEL
        )
        self._cached.append(self.arrays)
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self.arrays.checkpoint()
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()

    def __enter__(self) -> "Updatable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for state in self._cached:
            state.unpersist()
