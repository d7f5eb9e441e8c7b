"""Fixed-width numeric arrays and their conversion to and from NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, expr, lit, zip_with

from crashcast.functions.sql import INFINITY, quoted

# A matrix function in which each output row depends only on the corresponding input row.
RowWiseFunction = Callable[[np.ndarray], np.ndarray]

TILE_ROWS = 384


def is_finite_vector(col_name: str, width: int) -> Column:
    """Check whether an array column contains exactly ``width`` finite numbers."""
    return expr(
        f"size({quoted(col_name)}) = {width} AND forall({quoted(col_name)}, x -> abs(x) < {INFINITY})"
    )


def array_from_template(template: str, width: int) -> Column:
    """Build an array whose element ``i`` is the SQL ``template`` with ``{i}`` substituted.

    Unrolled expressions support code generation, unlike lambda functions, and allow the template to be
    an aggregate such as ``sum(vector[{i}])``.
    """
    return expr(f"array({', '.join(template.format(i=i) for i in range(width))})")


def dot(left: str | Column, right: str | Column) -> Column:
    """Return the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix. Requires at least one list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert an array with two or more dimensions to nested Arrow lists, one per row."""
    lists = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        lists = pa.ListArray.from_arrays(
            np.arange(0, len(lists) + 1, width, dtype=np.int32), lists
        )
    return lists


def apply_in_tiles(
    func: RowWiseFunction, matrix: np.ndarray, tile_rows: int = TILE_ROWS
) -> np.ndarray:
    """Apply a function to fixed-size tiles of rows, so its intermediate arrays stay in the CPU cache.

    The last tile is padded. Matrix products of the same shape round identically, so identical rows give
    identical results regardless of batching.
    """
    tile_size = max(tile_rows, 1)
    n_aligned_rows = len(matrix) - len(matrix) % tile_size
    tiles = list(
        np.ascontiguousarray(matrix[:n_aligned_rows]).reshape(
            -1, tile_size, matrix.shape[1]
        )
    )
    if n_aligned_rows < len(matrix):
        tiles.append(
            np.pad(matrix[n_aligned_rows:], ((0, -len(matrix) % tile_size), (0, 0)))
        )
    return np.concatenate([func(tile) for tile in tiles])[: len(matrix)]


def map_vectors(
    func: RowWiseFunction,
    vector_col: str | Column,
    result_type: str = "array<double>",
    tile_rows: int = TILE_ROWS,
) -> Column:
    """Apply a function to a vector column, one Arrow batch at a time."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return to_lists(
            apply_in_tiles(func, to_matrix(batch), tile_rows).astype(np.float64)
        )

    return arrow_udf(process_batch, result_type)(vector_col)
