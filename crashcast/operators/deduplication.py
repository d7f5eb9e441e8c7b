"""Key-based deduplication and upserts. Each task deduplicates its own rows before the shuffle."""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from crashcast.operators.joins import lookup
from crashcast.operators.ranking import top_n_per_group


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop duplicates, keeping one arbitrary row per key.

    Streaming queries keep every key in state because duplicates can arrive arbitrarily late. Spark's streaming
    deduplication has no partial aggregation, so duplicates within each Arrow batch are dropped first. Only the key
    column leaves the JVM for that step.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pa.array(~pd.Index(keys.to_numpy(zero_copy_only=False)).duplicated())

    if rows.isStreaming:
        return rows.where(
            arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
        ).dropDuplicates([key])
    return keep_latest(rows, [key], [key])


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as determined by the ``order`` columns."""
    return top_n_per_group(rows, key, [desc(name) for name in order], 1, "_age").drop(
        "_age"
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Upsert the latest update for each key, by ``order``, into the target. Matched rows are replaced entirely.

    The target is not shuffled as long as the updated keys are small enough to broadcast.
    """
    keys = updates_df.select(key)
    key_bytes = (
        keys.agg(F.sum(octet_length(col(key).cast("string")) + 64)).first()[0] or 0
    )
    unchanged_df = lookup(
        target_df,
        keys.distinct(),
        [key],
        table_bytes=key_bytes,
        row_key=[key],
        how="left_anti",
    )
    return unchanged_df.unionByName(
        keep_latest(updates_df, [key], order).select(*target_df.columns)
    )
