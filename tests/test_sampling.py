"""Tests for quota allocation and dataset splits, plus nearest-neighbour test helpers."""

import math

import numpy as np
import pytest

from crashcast.operators import splits
from crashcast.workspace import create_local_dataframe
from tests.support import assert_holdout_fraction, frame, settings


def test_quotas_use_largest_remainder_and_break_ties_by_lower_class():
    assert splits.allocate_quotas(2, {1: 1, 2: 1, 3: 1}) == {1: 1, 2: 1, 3: 0}
    assert splits.allocate_quotas(5, {1: 3, 2: 14, 3: 7}) == {1: 1, 2: 3, 3: 1}


@pytest.mark.parametrize("n_rows", [0, 1, 2, 11, 5_000_000])
def test_split_sizes_are_exact(spark, n_rows):
    df = spark.range(n_rows)
    split = splits.compute_split(df, ["id"], splits.TEST_AND_VALIDATION)
    n_test = math.ceil(n_rows / 5)
    n_validation = math.ceil((n_rows - n_test) / 10)
    expected = {
        "test": n_test,
        "validation": n_validation,
        "train": n_rows - n_test - n_validation,
    }
    assert {name: split.size(name) for name in expected} == expected
    assert dict(df.groupBy(split.side).count().collect()) == {
        name: n for name, n in expected.items() if n
    }


def test_rows_with_same_key_are_assigned_to_same_split(spark):
    df = spark.range(900).selectExpr("IF(id < 300, 0, id % 50) AS key")
    assignments = frame(splits.with_holdout(df, ["key"], repeated_keys=True).distinct())
    assert len(assignments) == 50
    assert_holdout_fraction(assignments.split)


@pytest.fixture(scope="module")
def points():
    """Return points in six groups: Gaussian, many ties, heavy-tailed, mostly duplicates, a pair and a singleton."""
    rng = np.random.default_rng(1)
    groups = [
        rng.normal(size=(1500, 6)),
        rng.integers(0, 3, (600, 6)),
        rng.standard_cauchy((400, 6)) ** 3,
        np.vstack([np.ones((200, 6)), 1 + rng.normal(size=(30, 6))]),
        rng.normal(size=(2, 6)),
        rng.normal(size=(1, 6)),
    ]
    return [
        (f"{g}-{i}", g, [*map(float, vector)])
        for g, group in enumerate(groups)
        for i, vector in enumerate(group)
    ]


def make_points_df(spark, points):
    return create_local_dataframe(
        spark, points, "id string, group int, vector array<double>"
    )


def brute_force_neighbours(points):
    for group in {group for _, group, _ in points}:
        ids, _, vectors = map(
            np.array, zip(*sorted(point for point in points if point[1] == group))
        )
        for query_idx, vector in enumerate(vectors):
            distances = np.sqrt(((vectors - vector) ** 2).sum(1))
            nearest = [
                idx
                for idx in np.argsort(distances, kind="stable")[:6]
                if idx != query_idx
            ][:5]
            for rank, neighbour_idx in enumerate(nearest, 1):
                pair = {
                    "id": str(ids[query_idx]),
                    "group": group,
                    "neighbour_id": str(ids[neighbour_idx]),
                }
                yield {
                    **pair,
                    "separation": float(distances[neighbour_idx]),
                    "rank": rank,
                }
