"""Training data cleaning and column profiling."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from crashcast.functions.sql import array, count_true, nan_as_null, quoted
from crashcast.schema import SEVERITIES, TARGET

# Minimum fraction of non-null values required in a training row.
MIN_NON_NULL_FRACTION = Fraction(80, 100)


def min_non_null_count(
    n_columns: int, *, round_up: bool, share: Fraction = MIN_NON_NULL_FRACTION
) -> int:
    """Convert the required non-null fraction ``share`` to a column count."""
    return (math.ceil if round_up else math.floor)(n_columns * share)


def drop_sparse_rows(
    df: DataFrame, min_non_null: int, columns: Sequence[str]
) -> DataFrame:
    """Keep rows in which at least ``min_non_null`` of the given columns are neither null nor NaN."""
    return df.dropna(thresh=min_non_null, subset=[quoted(name) for name in columns])


def count_non_missing(df: DataFrame) -> Column:
    """Return an expression counting the values in each row that are neither null nor NaN."""
    return expr(
        count_true(
            f"{nan_as_null(name, dtype)} IS NOT NULL" for name, dtype in df.dtypes
        )
    )


def is_labelled() -> Column:
    """Return a non-nullable predicate that is true for rows with a valid severity label."""
    return coalesce(col(TARGET).between(SEVERITIES[0], SEVERITIES[-1]), lit(False))


def labelled(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid severity label."""
    return df.filter(col(TARGET).between(SEVERITIES[0], SEVERITIES[-1]))


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns."""
    return df.selectExpr(
        *(f"{nan_as_null(name, dtype)} AS {quoted(name)}" for name, dtype in df.dtypes)
    )


def profile_values(df: DataFrame) -> DataFrame:
    """Return the missing count and the exact count of distinct non-missing values for each column position.

    Columns of the same data type share one scan and one shuffle, so each column is read only once.
    """
    profiles = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS pos", "0L AS n_missing", "0L AS n_distinct"
    )
    for group_dtype in dict.fromkeys(dtype for _, dtype in df.dtypes):
        columns = {
            pos: nan_as_null(name, dtype)
            for pos, (name, dtype) in enumerate(df.dtypes)
            if dtype == group_dtype
        }
        counts = (
            df.selectExpr(f"posexplode({array(columns.values())})")
            .groupBy("pos", "col")
            .count()
        )
        profiles = profiles.union(
            counts.selectExpr(
                f"{array(map(str, columns))}[pos]",
                "IF(col IS NULL, count, 0)",
                "int(col IS NOT NULL)",
            )
        )
    return profiles.groupBy("pos").agg(
        F.sum("n_missing").alias("n_missing"), F.sum("n_distinct").alias("n_distinct")
    )
