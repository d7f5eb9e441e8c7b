"""Tests for exact deduplication."""

import hashlib
import random

import pytest
from pyspark.sql.functions import expr, sha2, spark_partition_id, unhex

from crashcast.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    flag_duplicate_candidates,
)
from tests.llm.samples import (
    assert_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = (
        [generate_text(rng, 8) for _ in range(200)]
        + ["Hot copy"] * 100
        + ["hot COPY", "hot  copy", "É", "é"]
    )
    return [*enumerate(texts), *make_edge_case_rows()]


def brute_force_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            lower_ascii(text).encode()
        ).digest()


def test_exact_duplicates_match_brute_force(spark, rows):
    assert_rows(
        exact_duplicates(documents(spark, rows)), ["*"], brute_force_dedup(rows)
    )


def test_sharded_filter_and_salted_groups_match_brute_force(spark, rows, at_scale):
    assert_rows(
        exact_duplicates(documents(spark, rows), filter_bytes=200),
        ["*"],
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 300])
def test_keeps_one_complete_row_per_text(spark, rows, filter_bytes):
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df, filter_bytes=filter_bytes)
    assert deduped_df.columns == docs_df.columns and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    assert_rows(
        deduped_df,
        ["doc_id"],
        [
            (keep_id,)
            for keep_id, _ in {(row[1], row[4]) for row in brute_force_dedup(rows)}
        ],
    )


def make_digest_df(spark, n_rows, content_expr):
    return spark.range(0, n_rows, 1, 4).withColumn(
        "digest", unhex(sha2(expr(f"string({content_expr})"), 256))
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 2000])
@pytest.mark.parametrize("batch_rows", [10_000, 50])
def test_flags_all_duplicates_with_few_false_positives(spark, filter_bytes, batch_rows):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        flagged_df = flag_duplicate_candidates(
            make_digest_df(spark, 21_000, "id % 20000"), filter_bytes
        )
        candidate_ids = {row.id for row in flagged_df.filter("may_repeat").collect()}
    assert {*range(1000), *range(20_000, 21_000)} <= candidate_ids and len(
        candidate_ids
    ) < 2000 + 190


@pytest.mark.parametrize("filter_bytes", [1000, 20])
def test_sharded_filter_has_no_false_negatives_when_saturated(spark, filter_bytes):
    digest_df = make_digest_df(spark, 3000, "IF(id < 1000, -1, id DIV 2)")
    assert (
        flag_duplicate_candidates(digest_df, filter_bytes).filter("may_repeat").count()
        == 3000
    )


def test_more_shards_keep_job_count_bounded_and_preserve_partitioning(spark):
    digest_df = make_digest_df(spark, 4000, "id").withColumn(
        "source", spark_partition_id()
    )
    n_jobs = []
    for filter_bytes in (3000, 200):
        spark.sparkContext.setJobGroup(
            job_group := f"filter of {filter_bytes} bytes", ""
        )
        flagged_df = flag_duplicate_candidates(digest_df, filter_bytes)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        n_jobs.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
        assert all(
            before == after
            for before, after in flagged_df.select(
                "source", spark_partition_id()
            ).collect()
        )
    assert 0 < n_jobs[1] <= n_jobs[0] + 1


def test_empty_input_returns_empty_result(spark):
    assert (
        exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
