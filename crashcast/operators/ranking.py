"""Exact row numbers and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from crashcast.workspace import materialize


def _sum_preceding(value_col: Column, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, value_col: Column
) -> DataFrame:
    """For each partition of a multi-partition group, sum over the group's preceding and all its other partitions."""
    group_window = Window.partitionBy("_group")
    return (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum(value_col).alias("_sum"))
        .withColumns(
            {
                "_earlier": _sum_preceding(col("_sum"), group_window.orderBy("_range")),
                "_elsewhere": F.sum("_sum").over(group_window) - col("_sum"),
                "_parts": count("*").over(group_window),
            }
        )
        .filter("_parts > 1")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], value_col: Column
) -> DataFrame:
    """Add per-group sums of the integer ``value_col``: ``before`` over preceding rows and ``total`` over all rows.

    ``order`` must be unique within a group. A plain window would sort a whole group in one task, so the rows
    are range-partitioned by the sort order and each partition is summed separately. A group that spans several
    partitions adds the sums from its other partitions as offsets. Only the first and last group of a partition
    can cross a boundary, which bounds the size of the broadcast offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("_range", *group_cols)
    preceding_sum = _sum_preceding(value_col, partition_window.orderBy(*order))
    total = F.sum(value_col).over(partition_window)
    if partitioned_df.rdd.getNumPartitions() > 1:
        # Wrap the group columns in a struct to make the join null-safe.
        partitioned_df = partitioned_df.withColumn("_group", struct(*group_cols))
        partitioned_df = partitioned_df.join(
            broadcast(_compute_partition_offsets(partitioned_df, value_col)),
            ["_group", "_range"],
            "left",
        )
        preceding_sum = preceding_sum + zeroifnull("_earlier")
        total = total + zeroifnull("_elsewhere")
    return partitioned_df.select(
        *df.columns, preceding_sum.alias("before"), total.alias("total")
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``."""
    counted_df = with_running_total(df, group_cols, order, lit(1))
    return counted_df.withColumnsRenamed({"before": "position", "total": "group_size"})


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank.

    For a small ``n``, Spark applies the limit in each task before the shuffle, so skewed groups are not a problem.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
