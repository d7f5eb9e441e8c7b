"""Tests that streams reach the same final state regardless of arrival order, batching or crashes."""

import numpy as np
import pytest

from crashcast.cli import get_jobs
from crashcast.plans import ingest_sql, requests_sql, scoring
from crashcast.sources.store import StoredTable
from tests import brute_force
from tests.support import (
    PROBABILITY_COLUMNS,
    Tables,
    assert_same_rows,
    frame,
    to_matrix,
)


def run_stream_with_restarts(spark, source, output_dir, job_name, table):
    """Stream three randomly ordered batches, restarting for each and simulating one crash before a commit."""
    input_tables = Tables(output_dir / "inbox").add(
        "saved_models", source.arrow("saved_models")
    )
    rows = source.arrow(table)
    for batch_id, indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
    ):
        result_df = get_jobs()[job_name](
            spark, input_tables.add(table, rows.take(indices)).path, str(output_dir)
        )
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (output_dir / "progress" / "commits" / commit_file).unlink()
    return result_df


def test_keeps_latest_records_and_quarantines_invalid_lines_once(
    spark, awkward, tmp_path
):
    latest_df = run_stream_with_restarts(
        spark, awkward, tmp_path, "stream_ingest_exports", "accident_lines"
    )
    assert_same_rows(latest_df, awkward.sql(ingest_sql.LATEST_RECORDS))
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/quarantine").read(),
        awkward.sql(ingest_sql.REJECTED_LINES),
    )


def test_each_request_is_scored_exactly_once(spark, awkward, tmp_path):
    result_df = run_stream_with_restarts(
        spark, awkward, tmp_path, "stream_score_requests", "requests"
    )
    scored = frame(result_df).sort_values("request_id")
    inputs = (
        awkward.sql(requests_sql.ROBUST_REQUEST_INPUTS)
        .to_pandas()
        .sort_values("request_id")
    )
    assert list(scored.request_id) == list(inputs.request_id)
    expected = brute_force.ensemble_probabilities(
        awkward.model("robust"), to_matrix(inputs.features)
    )
    np.testing.assert_allclose(scored[PROBABILITY_COLUMNS], expected, atol=1e-9)


def test_each_request_file_gets_one_status(spark, awkward, tmp_path):
    statuses_df = run_stream_with_restarts(
        spark, awkward, tmp_path, "stream_score_request_files", "request_files"
    )
    scored = frame(scoring.score_request_files(spark, awkward.path))

    def build_expected_status(file):
        elements = brute_force.parse_json_elements(file["content"])
        file_scores = scored[scored.file_id == file["file_id"]]
        return {
            "file_id": file["file_id"],
            "status": "invalid" if elements is None else "scored",
            "n_requests": len(file_scores),
            "n_skipped": len(elements or []) - len(file_scores),
            "highest_level": (
                int(file_scores.severity_level.max()) if len(file_scores) else None
            ),
            "mean_confidence": (
                float(file_scores.confidence.mean()) if len(file_scores) else None
            ),
        }

    assert_same_rows(
        statuses_df, [*map(build_expected_status, awkward.rows("request_files"))]
    )
    assert StoredTable(spark, f"{tmp_path}/predictions", "json").read().count() == len(
        scored
    )
