"""Skew-resistant joins against a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from crashcast.session import StrategyThreshold
from crashcast.workspace import materialize

# Cap the number of salted keys to bound the broadcast size. Any other key holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
STREAM_SALT_BUCKETS = 16


def estimate_vector_table_bytes(n_rows: int, vector_dim: int) -> int:
    """Conservatively estimate the in-memory size of a table with a key and ``vector_dim`` numbers per row."""
    return n_rows * (96 + 8 * vector_dim)


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the join keys with too many rows for one task, with their salt bucket counts as ``_salts``."""
    n_salts = ceil(count("*") / StrategyThreshold.ROWS_PER_TASK.of(df.sparkSession))
    hot_keys_df = df.groupBy(*on).agg(n_salts.alias("_salts")).filter("_salts > 1")
    return materialize(hot_keys_df.orderBy(desc("_salts")).limit(MAX_HOT_KEYS))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    table_bytes: float,
    row_key: Sequence[str],
    how: str = "inner",
    key_counts_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, using an inner, left or anti join.

    The table is broadcast if its measured size, ``table_bytes``, is within the session's threshold. Otherwise
    a salted sort-merge join is used: rows with a hot key are hashed by ``row_key`` into as many salt buckets as
    needed, and only the lookup rows for hot keys are replicated. Pass ``key_counts_from`` to detect hot keys
    from a DataFrame that has the same keys as ``rows`` and is cheaper to compute.
    """
    on = list(on)
    if table_bytes <= StrategyThreshold.BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(broadcast(table), on, how)

    if rows.isStreaming:
        # Key counts are not known in advance for a stream, so salt all keys uniformly. A stream may also contain
        # duplicate rows, so include the partition ID in the hash to spread them out.
        rows, table = (
            df.withColumn("_salts", lit(STREAM_SALT_BUCKETS)) for df in (rows, table)
        )
        row_key = [*row_key, spark_partition_id()]
    else:
        hot_keys_df = broadcast(
            _find_hot_keys(rows if key_counts_from is None else key_counts_from, on)
        )
        rows, table = (df.join(hot_keys_df, on, "left") for df in (rows, table))
    n_salts = coalesce("_salts", lit(1))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*row_key), n_salts)).drop(
        "_salts"
    )
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
