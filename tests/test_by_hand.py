"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""

from datetime import datetime
from math import log, nan

import pytest

from crashcast.cli import get_jobs
from crashcast.schema import ACCIDENT_COLUMNS, TABLES, to_ddl
from crashcast.workspace import create_local_dataframe
from tests.support import Tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on tables given as lists of dicts. Omitted columns default to null."""

    def run_job(job_name, **tables):
        for name, rows in tables.items():
            full_rows = [tuple(map(row.get, TABLES[name])) for row in rows]
            Tables(tmp_path).add(
                name,
                create_local_dataframe(
                    spark, full_rows, to_ddl(TABLES[name])
                ).toArrow(),
            )
        return get_jobs()[job_name](spark, str(tmp_path)).collect()

    return run_job


def test_metrics_by_city(run):
    scores = [
        {"state": "A", "city": "x", "severity": 1, "network": [0.5, 0.5, 0, 0]},
        {
            "state": "A",
            "city": "x",
            "severity": 2,
            "network": [1, 0, 0, 0],
            "trees": [nan, 1, 0, 0],
        },
        {
            "state": "A",
            "city": "x",
            "severity": 2,
            "network": [0.2, 0.8, 0, 0],
            "trees": [0, 1, 0],
        },
        {"state": "A", "city": "x", "severity": 5, "network": [1, 0, 0, 0]},
        {"state": "A", "city": None, "severity": 4, "trees": [0.1, 0.1, 0.1, 0.4]},
    ]
    assert {
        row[:3]: row[3:] for row in run("metrics_by_city", model_scores=scores)
    } == {
        ("network", "A", "x"): pytest.approx(
            (3, 2 / 3, -log(0.5 * 1e-7 * 0.8) / 3, 2 / 3)
        ),
        ("trees", "A", None): pytest.approx((1, 1, -log(0.4), 1)),
    }


def test_selects_best_ensemble_weight(run):
    scores = [
        {"severity": severity, "network": [1, 0, 0, 0], "trees": [0, 1, 0, 0]}
        for severity in (1, 1, 1, 1, 2, 0)
    ]
    metrics_by_weight = {
        row.network_percent: row[1:]
        for row in run("tune_ensemble_weight", model_scores=scores)
    }
    assert [percent for percent, row in metrics_by_weight.items() if row[-1]] == [
        80
    ] and len(metrics_by_weight) == 11
    assert metrics_by_weight[0][:3] == pytest.approx((5, 0.2, -0.8 * log(1e-7)))
    assert metrics_by_weight[50][:3] == pytest.approx((5, 0.8, log(2)))
    assert metrics_by_weight[80][:3] == pytest.approx(
        (5, 0.8, -0.8 * log(0.8) - 0.2 * log(0.2))
    )


def test_request_time_features(run):
    requests = [
        {
            "request_id": 1,
            "datetime": " 07/04/2021 ",
            "timestamp": "2023-12-25T17:05:00+09:00",
        },
        {
            "request_id": 2,
            "datetime": "2023-02-30",
            "timestamp": "2023-12-25 17:05",
            "hour": 24,
            "year": 1999,
        },
    ]
    assert sorted(map(tuple, run("request_time_features", requests=requests * 2))) == [
        (1, "basic", "text", 0, 6, 7, 2021, 1, 1, None, None, None),
        (1, "robust", "text", 17, 0, 12, 2023, 0, 0, 1, 1, 1),
        (2, "basic", "unreadable", 24, None, None, 1999, None, None, None, None, None),
        (2, "robust", "given", 24, None, None, 1999, None, None, None, None, None),
    ]


def test_request_warnings(run, small):
    requests = [
        {
            "request_id": 1,
            "city": "No Such Town",
            "temperature": 50.0,
            "datetime": "2023-05-03",
        },
        {"request_id": 2, "temperature": nan, "roundabout": True},
        {"request_id": 3, "datetime": "yesterday"},
    ]
    warning_rows = run(
        "request_warnings",
        requests=requests * 2,
        saved_models=small.rows("saved_models"),
    )
    counts = {(row.model_name, row.feature): row[3:] for row in warning_rows}
    expected = {
        "city": (2, 1, 1),
        "temperature": (2, 1, 0),
        "hour": (2, 1, 0),
        "roundabout": (2, 1, 0),
    }
    assert counts["basic", "street"] == (2, 2, 0)
    assert {feature: counts["basic", feature] for feature in expected} == expected
    assert counts["robust", "duration_minutes"] == (3, 3, 0)


def test_merge_accident_exports_upserts_latest_valid_records(run):
    def make_export_line(file_id, line_no, day, accident_id, severity):
        csv_line = (
            f"{accident_id},{severity},2023-05-03 15:30:00,2023-05-03 16:30:00"
            + "," * (len(ACCIDENT_COLUMNS) - 4)
        )
        return {
            "file_id": file_id,
            "line_no": line_no,
            "received_at": datetime(2024, 1, day),
            "line": csv_line,
        }

    existing_rows = [
        {"id": accident_id, "severity": 1, "city": "Old"}
        for accident_id in ("A-1", "A-2", "A-3")
    ]
    lines = [
        make_export_line(9, 1, 1, "A-1", 2),
        make_export_line(1, 1, 2, "A-1", 3),
        make_export_line(1, 2, 2, "A-2", "high"),
    ]
    lines += [
        make_export_line(1, 3, 2, "a-3", 2),
        make_export_line(2, 1, 2, "a-3", 3),
        make_export_line(2, 2, 2, "a-3", 4),
    ]
    merged = run(
        "merge_accident_exports", accidents=existing_rows, accident_lines=lines
    )
    assert {row.id: (row.severity, row.city, row.outcome) for row in merged} == {
        "A-1": (3, None, "replaced"),
        "A-2": (1, "Old", "kept"),
        "A-3": (1, "Old", "kept"),
        "a-3": (4, None, "inserted"),
    }


def test_concatenates_mean_token_embedding_with_photo_vector(run):
    embeddings = [
        {"vec_id": i, "embedding": [value] * 64}
        for i, value in enumerate([9.0, 1.0, 4.0, nan])
    ]
    reports = [
        {
            "report_id": 1,
            "token_ids": [1, 0, 2, None, 1, 3, 77],
            "photo_vector": [0.5] * 16,
        },
        {"report_id": 2, "photo_vector": [0.25] * 16},
        {"report_id": 3, "token_ids": [1], "photo_vector": [0.5] * 15},
    ]
    assert sorted(
        map(
            tuple,
            run(
                "fuse_report_features", accident_reports=reports, embeddings=embeddings
            ),
        )
    ) == [
        (1, 3, [2.0] * 64 + [0.5] * 16),
        (2, 0, [0.0] * 64 + [0.25] * 16),
    ]


def test_pair_differences(run):
    reports = [
        {"report_id": i, "photo_vector": v}
        for i, v in enumerate([[1.0, -2.0] * 8, [3.0, 1.0] * 8, [nan] * 16])
    ]
    pair_rows = [(1, 0, 1, 1), (2, 1, 0), (3, 1, 1, 0), (4, 0, 2), (5, 0, 9)]
    pairs = [dict(zip(TABLES["report_pairs"], pair)) for pair in pair_rows]
    assert sorted(
        map(
            tuple, run("pair_differences", accident_reports=reports, report_pairs=pairs)
        )
    ) == [
        (1, 1, [2.0, 3.0] * 8, 40.0),
        (2, None, [2.0, 3.0] * 8, 40.0),
        (3, 0, [0.0] * 16, 0.0),
    ]
