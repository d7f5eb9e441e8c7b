"""Scalability tests for large, skewed data: balanced partitions and efficient physical plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from crashcast.cli import get_jobs
from crashcast.operators.dictionaries import CategoryDictionary
from crashcast.operators.joins import lookup
from crashcast.operators.ranking import with_running_total
from tests.support import assert_same_rows


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(6000).selectExpr("id", "IF(id % 2 = 0, 0, id % 500) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, at_scale, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(
        skewed, lookup_df, ["key"], table_bytes=1, row_key=["id"], how=how
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark, skewed, at_scale):
    joined_df = lookup(
        skewed, spark.range(500).toDF("key"), ["key"], table_bytes=1, row_key=["id"]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 6000 / 4
    )


def test_encoding_with_multiple_large_dictionaries_shuffles_rows_once(
    spark, skewed, at_scale, plan
):
    df = skewed.selectExpr(
        "id",
        "string(key) AS a",
        "string(nullif(key % 60, 7)) AS b",
        "string(key % 45) AS c",
    )
    dictionary = CategoryDictionary.from_lists(
        spark, dict.fromkeys("abc", [*map(str, range(40)), "nan"])
    )
    joined_df, code_exprs = dictionary.codes(df, ["id"])
    encoded_df = joined_df.selectExpr(
        "id", "array(a, b, c)", f"array({', '.join(code_exprs.values())})"
    )
    assert len(re.findall(r"Project \[id#.*\n.*SortMergeJoin", plan(encoded_df))) == 1
    rows = encoded_df.collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    for _, categories, codes in rows:
        assert codes == [
            40 if value is None else int(value) if int(value) < 40 else -1
            for value in categories
        ]


def test_running_totals_match_window_function(skewed, at_scale):
    df = skewed.withColumn("key", nullif("key", lit(0)))
    amount = col("id") % 3
    window = Window.partitionBy("key")
    preceding_sum = F.sum(amount).over(window.orderBy("id")) - amount
    total = F.sum(amount).over(window)
    expected_df = df.withColumns({"before": preceding_sum, "total": total})
    assert_same_rows(with_running_total(df, ["key"], ["id"], amount), expected_df)


@pytest.mark.parametrize(
    "job",
    [
        "accident_time_features",
        "drop_sparse_accidents",
        "scale_measurements",
        "robust_feature_matrix",
        "training_targets",
        "blend_model_scores",
        "pair_differences",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small, plan, job):
    assert not re.search(
        r"\bExchange|Python|Arrow|Cartesian|NestedLoop",
        plan(get_jobs()[job](spark, small.path)),
    )


def test_partial_deduplication_runs_before_shuffle(spark, small, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(get_jobs()["prepare_requests_robust"](spark, small.path)),
    )


@pytest.mark.parametrize("job", ["request_model_probabilities"])
def test_plan_has_single_python_udf_evaluation(spark, small, plan, job):
    assert re.findall(r"\w+EvalPython", plan(get_jobs()[job](spark, small.path))) == [
        "ArrowEvalPython"
    ]
