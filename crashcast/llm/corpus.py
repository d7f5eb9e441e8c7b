"""Shared helpers for reading documents and labels and joining operator results back to the input rows.

Documents are any DataFrame with an integer ``doc_id`` and a string ``text``. Operators use only these two columns
and carry the input row as a struct, so input column names cannot collide with internal ones.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    struct,
    xxhash64,
    zeroifnull,
)

from crashcast.operators.joins import lookup
from crashcast.session import StrategyThreshold
from crashcast.workspace import materialize

NULL_ID_RANK = 2**63 - 1
# Identifies a document even when ids are duplicated or null. Rows that match on both columns are duplicates.
DOCUMENT_KEY = ("rank", "text_hash")
BYTES_PER_NARROW_ROW = 128
# The join key Bloom filter uses one 64-bit word per few keys, and stops being selective at much higher loads.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 24
MAX_FILTER_WORDS = 1 << 23
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def id_to_rank(id_col: str) -> Column:
    """Convert an id column to a non-null sort key that orders null ids last."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_RANK))


def rank_to_id(rank: str | Column) -> Column:
    """Convert a rank back to its nullable id."""
    return nullif(rank, lit(NULL_ID_RANK))


def texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and full ``text`` of every row."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct, alongside its full ``text`` and the ``DOCUMENT_KEY`` columns."""
    return docs.select(
        struct("*").alias("row"),
        id_to_rank("doc_id").alias("rank"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its shuffle files immediately, as they are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _bloom_filter_predicate(table: DataFrame, on: Sequence[str], n_keys: int) -> Column:
    """Build a size-capped Bloom filter of the table's join keys and return its membership predicate."""
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(on)})"
    word_idx = expr(f"shiftrightunsigned({hash_sql}, 24) % {n_words} AS word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * probe}) & 63))"
            for probe in range(4)
        )
    )
    nonzero_words = table.groupBy(word_idx).agg(bit_or(mask).alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = table.sparkSession.sparkContext.broadcast(words)

    def get_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return arrow_udf(get_words, "long")(word_idx).bitwiseAND(mask) == mask


def adaptive_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str | Column],
    how: str = "inner",
    row_bytes: Column | int = 0,
    few_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per key, choosing the join strategy by the table's size.

    A table within the session's broadcast threshold is broadcast. Otherwise hot keys are salted by ``spread_by``.
    ``row_bytes`` is the size of a table row beyond a few numeric columns. If ``few_match`` is set, a Bloom filter of
    the table's keys keeps most unmatched rows out of the shuffle.
    """
    n_keys, table_bytes = table.agg(
        count("*"), zeroifnull(F.sum(lit(row_bytes) + BYTES_PER_NARROW_ROW))
    ).first()
    join = partial(
        lookup, table=table, on=on, table_bytes=table_bytes, row_key=spread_by, how=how
    )
    needs_shuffle = table_bytes > StrategyThreshold.BROADCAST_BYTES.of(df.sparkSession)
    if not (
        few_match and needs_shuffle and n_keys <= MAX_KEYS_PER_WORD * MAX_FILTER_WORDS
    ):
        return join(df)
    may_match = _bloom_filter_predicate(table, on, n_keys)
    joined = join(df.filter(may_match))
    return (
        joined
        if how == "inner"
        else joined.unionByName(df.filter(~may_match), allowMissingColumns=True)
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``labels`` on ``doc_id``, adding a ``label`` of 0 or 1.

    Other label values, null labels and null ids are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    labels_by_id = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return adaptive_join(df, labels_by_id, ["doc_id"], spread_by=df.columns)
