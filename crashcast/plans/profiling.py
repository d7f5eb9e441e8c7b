"""Jobs that profile the accident table and report how much of it is usable for training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, lit

from crashcast.functions.probabilities import one_hot
from crashcast.functions.sql import category_text, quoted
from crashcast.operators.balancing import balanced_weights, by_severity, class_counts
from crashcast.operators.cleaning import (
    count_non_missing,
    is_labelled,
    labelled,
    replace_nans_with_nulls,
    profile_values,
)
from crashcast.operators.features import BASIC, FEATURE_SETS, ROBUST
from crashcast.schema import (
    ACCIDENT_COLUMNS,
    CATEGORY_COLUMNS,
    SEVERITIES,
    get_column_role,
)
from crashcast.sources.tables import read_table

__all__ = [
    "profile_rows",
    "profile_columns",
    "approx_category_counts",
    "drop_sparse_accidents",
    "class_balance",
    "training_targets",
    "severity_by_season_rush_hour",
]

# HyperLogLog sketches with 2**14 buckets have a standard error below 1 percent.
_SKETCH_BITS = 14


def profile_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Count the accidents that each training job would drop as too sparse or unlabelled, and those it keeps."""
    accidents = read_table(spark, tables, "accidents")
    thresholds = {
        name: feature_set.min_present() for name, feature_set in FEATURE_SETS.items()
    }
    rule_exprs = (
        f"""struct(
            '{name}' AS rule, {min_present} AS min_present, count(*) AS n_rows, {len(accidents.columns)} AS n_columns,
            count_if(n_present < {min_present}) AS n_sparse,
            count_if(n_present >= {min_present} AND NOT labelled) AS n_unlabelled,
            count_if(n_present >= {min_present} AND labelled) AS n_kept)"""
        for name, min_present in thresholds.items()
    )
    row_stats = accidents.select(
        count_non_missing(accidents).alias("n_present"), is_labelled().alias("labelled")
    )
    return row_stats.selectExpr(f"array({', '.join(rule_exprs)}) AS rules").select(
        inline("rules")
    )


def profile_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Report each column's training role, missing value count and exact distinct count."""
    accidents = read_table(spark, tables, "accidents")
    roles = [get_column_role(name, data_type) for name, data_type in accidents.dtypes]
    return profile_values(accidents).select(
        get(lit(accidents.columns), "pos").alias("column_name"),
        "pos",
        get(lit(roles), "pos").alias("role"),
        "n_missing",
        "n_distinct",
    )


def approx_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each categorical column's cardinality in a single scan, shuffling only an HLL sketch per column."""
    # Hash the values first because hll_sketch_agg skips empty strings.
    estimate_exprs = (f"""struct(
            '{name}' AS column_name,
            count_if({quoted(name)} IS NULL) AS n_nulls,
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64({category_text(name, ACCIDENT_COLUMNS[name])}), {_SKETCH_BITS})
            ) AS approx_categories)""" for name in CATEGORY_COLUMNS)
    estimates = read_table(spark, tables, "accidents").selectExpr(
        f"array({', '.join(estimate_exprs)}) AS estimates"
    )
    return estimates.select(inline("estimates"))


def drop_sparse_accidents(spark: SparkSession, tables: str) -> DataFrame:
    """Keep accidents that are at least 80 percent complete, and flag those that also meet the basic job's threshold."""
    accidents = read_table(spark, tables, "accidents")
    with_counts = accidents.withColumn("n_present", count_non_missing(accidents))
    valid_df = replace_nans_with_nulls(
        with_counts.filter(col("n_present") >= ROBUST.min_present())
    )
    return valid_df.withColumn("meets_basic", col("n_present") >= BASIC.min_present())


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Report the frequency and balanced class weight of each label, up to the highest observed label."""
    counts_sql = ", ".join(f"count_if(severity = {level})" for level in SEVERITIES)
    return (
        labelled(read_table(spark, tables, "accidents"))
        .selectExpr(
            f"slice(array({counts_sql}), 1, max(severity)) AS counts", "count(*) AS n"
        )
        .selectExpr(
            "posexplode(counts) AS (label, n_rows)",
            "n",
            "size(array_remove(counts, 0L)) AS n_classes",
        )
        .selectExpr(
            "label",
            "n_rows",
            "n_rows / n AS share",
            "n_classes",
            "try_divide(n, n_classes * n_rows) AS weight",
        )
    )


def training_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the zero-based label, one-hot vector and balanced class weight for each labelled accident."""
    accidents = labelled(read_table(spark, tables, "accidents"))
    counts = class_counts(accidents)
    return accidents.withColumn("label", col("severity") - 1).select(
        "id",
        "label",
        one_hot("label", max(counts, default=1)).alias("one_hot"),
        by_severity(balanced_weights(counts)).alias("weight"),
    )


def severity_by_season_rush_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the severity distribution by season and rush hour for training-eligible accidents."""
    accidents, _ = ROBUST.training_rows(read_table(spark, tables, "accidents"))
    counts = accidents.groupBy("season", "is_rush_hour", "severity").agg(
        count("*").alias("n_rows")
    )
    period_window = Window.partitionBy("season", "is_rush_hour")
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(period_window)
    )
