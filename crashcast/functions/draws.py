"""Deterministic random values derived from a hash of the row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a retried task produces the same values.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log1p,
    pi,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

RANDOM_BITS = 63
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def draw(key: Sequence[str | Column], seed: int, salt: str) -> Column:
    """Return a uniform non-negative 63-bit integer. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key), 64 - RANDOM_BITS)


def random_uniform(key: Sequence[str | Column], seed: int, salt: str) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftright(draw(key, seed, salt), RANDOM_BITS - 53) / float(1 << 53)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def random_uniform_batch(row_seeds: np.ndarray, *salt: int) -> np.ndarray:
    """Generate one uniform double per row inside a task, from row seeds produced by ``draw``."""
    offset = np.random.default_rng(salt).integers(1 << 64, dtype=np.uint64)
    return (mix64(row_seeds.view(np.uint64) + offset) >> 11) / float(1 << 53)


def random_normal_array(
    key: Sequence[str | Column], width: int, seed: int, salt: str
) -> Column:
    """Return an array of independent standard normal values, using the Box-Muller transform."""

    def sample_normal(position: Column) -> Column:
        radius = random_uniform([*key, position], seed, f"{salt} radius")
        angle = random_uniform([*key, position], seed, f"{salt} angle")
        return sqrt(-2 * log1p(-radius)) * cos(2 * pi() * angle)

    return transform(sequence(lit(1), lit(width)), sample_normal)
