"""End-to-end tests for the corpus jobs."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from crashcast.llm import queries, queries_sql
from tests.support import assert_same_rows, auc, frame


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.find_exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.find_repeated_passages, queries_sql.WORDS_OUTSIDE_REPEATED_PASSAGES),
    ],
    ids=["exact copies", "repeated passages"],
)
def test_job_matches_reference_sql(spark, small, job, statement):
    with duckdb.connect() as connection:
        connection.register("documents", small.arrow("documents"))
        assert_same_rows(job(spark, small.path), pa.table(connection.sql(statement)))


@pytest.mark.parametrize(
    "job, label, holdout, least_auc",
    [
        (queries.score_quality, "quality", (4, 2), 0.98),
        (queries.score_toxicity, "toxic", (3, 1), 0.9),
    ],
)
def test_predicts_holdout_labels(spark, medium, job, label, holdout, least_auc):
    result = frame(job(spark, medium.path))
    assert list(result.columns[:4]) == ["doc_id", "held_out", "score", "predicted"]
    assert list(result.held_out) == [
        zlib.crc32(str(i).encode()) % holdout[0] == holdout[1] for i in result.doc_id
    ]
    assert (
        len(result) == len(medium.arrow("documents"))
        and (result.predicted == (result.score >= 0.7)).all()
    )
    held_out = result[result.held_out].merge(medium.frame("labels"))
    assert (
        auc(held_out[label], held_out.score) >= least_auc
        and (held_out.predicted == held_out[label]).mean() >= 0.95
    )


def test_training_labels_exclude_holdout(spark, medium):
    ids = frame(
        queries.load_training_labels(
            spark, medium.path, "toxic", queries.TOXICITY_HOLDOUT
        )
    ).doc_id
    assert {zlib.crc32(str(i).encode()) % 3 for i in ids} == {0, 2}


def test_language_model_beats_unigram_baseline_on_holdout(spark, small):
    result = frame(queries.score_language(spark, small.path))
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (result.score > result.base_score)[result.held_out].mean() >= 0.9


def test_packing_overhead_is_at_most_two_percent(spark, medium):
    result = frame(queries.pack_documents(spark, medium.path))
    assert list(result.columns) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.sequence_id.nunique() <= 1.02 * result.length.sum() / 2048
