"""Tests for the quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crashcast.llm.corpus import with_labels
from crashcast.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality,
    fit_isotonic_curve,
    quality_scores,
)
from crashcast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from crashcast.workspace import create_local_dataframe
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic prose in which every third document is deliberately corrupted."""
    rng = random.Random(0)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:25] * 30,
    ]
    texts = [generate_text(rng, rng.randrange(30, 200)) for _ in range(450)]
    return [
        (i, text if i % 3 else rng.choice(corruptions)(text))
        for i, text in enumerate(texts)
    ]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def test_text_statistics_match_hand_computed_values():
    empty_stats, sample_stats = (
        dict(zip(STATISTIC_NAMES, row))
        for row in text_statistics(pa.array(["", "Go go go #1\nGo go go #1"]))
    )
    assert set(empty_stats.values()) == {0}
    expected = {
        "upper_share": 2 / 23,
        "symbol_share": 2 / 23,
        "stutter_share": 2 / 8,
        "top_word_share": 3 / 8,
    }
    expected |= {
        "repeated_word_share": 5 / 8,
        "repeated_trigram_share": 2 / 6,
        "repeated_line_share": 1 / 2,
    }
    assert {name: sample_stats[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, 0)(points)[
        :, :-1
    ]
    np.testing.assert_allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(2) / 8),
        atol=0.03,
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, positive_rates = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 1, 1, 2]), np.array([2, 1, 3, 2])
    )
    assert (list(knots), list(positive_rates)) == ([0, 1.75, 3], [0, 0.5, 1])


def test_aggregated_normal_equations_match_full_ridge_solution(spark, rows):
    labels_df = labels(spark, [(i, int(i % 3 > 0)) for i, _ in rows])
    model = fit_quality(
        with_labels(document_statistics(documents(spark, rows)), labels_df),
        n_features=40,
        ridge=0.5,
    )
    features = model.features(text_statistics(pa.array([text for _, text in rows])))
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(41),
        features.T @ (np.arange(len(rows)) % 3 > 0),
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)


def test_classifies_unlabelled_texts_and_scores_edge_case_rows(spark, rows):
    label_rows = [(i, int(i % 3 > 0)) for i in range(300)] + [
        (1, 1),
        (300, None),
        (301, 7),
        (None, 1),
        (123456, 0),
    ]
    scores = quality_scores(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    ).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in rows + make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    score_by_id = {row.doc_id: row.score for row in scores}
    assert all(
        (score_by_id[i] >= 0.7) == (i % 3 > 0) for i in range(300, 450)
    ) and score_by_id[9001] == pytest.approx(score_by_id[9002])


def test_scores_default_to_half_without_labels(spark):
    assert {
        row.score
        for row in quality_scores(
            documents(spark, make_edge_case_rows()), labels(spark, [])
        ).collect()
    } == {0.5}
    assert quality_scores(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
