"""Tests for metrics against hand-computed values and for approximate AUC bounds."""

import numpy as np
import pytest

from crashcast.operators import metrics
from crashcast.plans import evaluation, evaluation_sql
from crashcast.workspace import create_local_dataframe
from tests.support import auc, frame

PREDICTIONS_SCHEMA = "model string, severity int, probabilities array<double>"


def test_evaluation_report_matches_hand_computed_metrics(spark):
    rows = [
        (1, [0.7, 0.1, 0.1, 0.1]),
        (1, [0.4, 0.4, 0.1, 0.1]),
        (2, [0.1, 0.6, 0.2, 0.1]),
        (2, [0.4, 0.3, 0.2, 0.1]),
        (2, [0.1, 0.5, 0.3, 0.1]),
        (3, [0.1, 0.2, 0.6, 0.1]),
        (3, [0.1, 0.5, 0.3, 0.1]),
        (4, [0.1, 0.2, 0.4, 0.3]),
    ]
    report = metrics.build_evaluation_report(
        create_local_dataframe(spark, [("m", *row) for row in rows], PREDICTIONS_SCHEMA)
    )["m"]
    summary = [
        report[name] for name in ("accuracy", "log_loss", "f1_weighted", "roc_auc")
    ]
    assert summary == pytest.approx([0.625, 0.824960, 0.575, 0.916667], abs=1e-6)
    assert [report["classes"][level]["f1"] for level in "1234"] == pytest.approx(
        [0.8, 2 / 3, 0.5, 0]
    )
    assert report["confusion_matrix"] == [
        [2, 0, 0, 0],
        [1, 2, 0, 0],
        [0, 1, 1, 0],
        [0, 0, 1, 0],
    ]


def test_mean_auc_is_null_when_severity_class_is_missing(spark):
    rows = [("m", 1, [0.7, 0.1, 0.1, 0.1]), ("m", 2, [0.1, 0.7, 0.1, 0.1])]
    report = metrics.build_evaluation_report(
        create_local_dataframe(spark, rows, PREDICTIONS_SCHEMA)
    )["m"]
    assert report["roc_auc"] is None
    assert set(report["classes"]) == {"1", "2", "accuracy", "macro avg", "weighted avg"}


def test_approximate_auc_bounds_contain_exact_auc(spark, tables):
    exact_auc = tables.sql(evaluation_sql.CLASS_AUC).to_pandas()
    comparison = frame(evaluation.approx_class_auc(spark, tables.path)).merge(exact_auc)
    assert len(comparison) == 8
    assert comparison.auc.between(
        comparison.auc_low - 1e-12, comparison.auc_high + 1e-12
    ).all()
    assert (comparison.auc_high - comparison.auc_low <= 0.01).all()


@pytest.mark.parametrize("centre, width", [(0.0, 1e-200), (1.0, -1e-9), (0.5, 1e-9)])
def test_auc_bounds_stay_tight_for_clustered_scores(spark, centre, width):
    rng = np.random.default_rng(0)
    severity = rng.integers(1, 5, 400)
    scores = centre + width * (rng.random((400, 4)) + np.eye(4)[severity - 1] / 3)
    scored_df = create_local_dataframe(
        spark,
        [("m", *row) for row in zip(severity.tolist(), scores.tolist())],
        PREDICTIONS_SCHEMA,
    )
    for row in metrics.bounded_auc(scored_df, ["model"]).collect():
        exact_auc = auc(severity == row.severity, scores[:, row.severity - 1])
        assert (
            row.auc_low - 1e-12
            <= exact_auc
            <= row.auc_high + 1e-12
            <= row.auc_low + 0.01
        )
