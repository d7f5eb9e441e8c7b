"""Tests for near-duplicate embedding detection, checked against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from crashcast.llm.embedding_dedup import (
    CodeSearch,
    estimate_cosines,
    find_near_duplicate_vectors,
    quantize,
    random_rotation,
)
from crashcast.workspace import create_local_dataframe
from tests.llm.samples import assert_rows, brute_force_components


def make_vector_with_cosine(rng, vector, cosine):
    """Return a randomly scaled vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.1, 9)


def embeddings(spark, rows):
    rows = [(*row, "clash", 1) for row in rows]
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>, digest string, rank int"
    ).repartition(3)


def brute_force_clusters(rows):
    def normalize(vector):
        values = np.array(vector or [0], float)
        return (
            values / math.hypot(*values)
            if np.isfinite(values).all() and values.any()
            else np.zeros(1)
        )

    unit_vectors = [normalize(vector) for _, vector in rows]
    adjacency = [
        [len(a) == len(b) and a @ b >= 0.95 for b in unit_vectors] for a in unit_vectors
    ]
    return brute_force_components([vec_id for vec_id, _ in rows], adjacency)


@pytest.fixture(scope="module")
def rows():
    """Return pairs on both sides of the threshold, a chain, a dense cluster, exact duplicates and isolated vectors."""
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(150, 24)))
    vectors += [
        make_vector_with_cosine(
            rng, vector, rng.choice([0.9, 0.949999, 0.950001, 0.97])
        )
        for vector in vectors[:80]
    ]
    for _ in range(12):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.96))
    vectors += [
        make_vector_with_cosine(rng, vectors[100], 0.975) for _ in range(90)
    ] + [vectors[101]] * 60
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    edge_cases += [[1e300, 1e300], [1e-300, 1e-300], [2.0], [5.0], [-1.0]]
    rows = list(
        enumerate([vector.tolist() for vector in rng.permutation(vectors)] + edge_cases)
    )
    return [*rows, rows[3], (None, rows[4][1]), (None, None)]


def test_links_and_components_match_brute_force(spark, rows):
    assert_rows(
        find_near_duplicate_vectors(
            embeddings(spark, rows), CodeSearch(recall=1 - 1e-7)
        ),
        ["*"],
        brute_force_clusters(rows),
    )


def test_counts_each_link_once_across_bands_and_tiles(spark, rows):
    search = CodeSearch(recall=1 - 1e-7)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), search, bucket_vectors=30, block_vectors=25
    )
    assert_rows(result_df, ["*"], brute_force_clusters(rows))


def test_default_search_has_high_recall_at_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(3000, 64)))
    rows = list(
        enumerate(
            vector.tolist()
            for vector in vectors
            + [make_vector_with_cosine(rng, base, 0.9501) for base in vectors]
        )
    )
    counts = dict(
        find_near_duplicate_vectors(embeddings(spark, rows))
        .groupBy("n_links")
        .count()
        .collect()
    )
    assert set(counts) <= {0, 1} and counts[1] >= 0.995 * len(rows)


def test_cosine_estimates_are_unbiased_and_bounds_prune_most_unrelated_pairs():
    rng = np.random.default_rng(2)
    pair_indices = (np.array([0]), np.array([1]))
    pair = np.array([np.eye(32)[0], make_vector_with_cosine(rng, np.eye(32)[0], 0.6)])
    estimates = [
        estimate_cosines(
            pa.table(quantize(pair, random_rotation(32, seed))), *pair_indices
        )
        for seed in range(1000)
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.012)
    unrelated = pa.table(quantize(rng.normal(size=(400, 64)), random_rotation(64, 0)))
    assert (
        CodeSearch().may_link(unrelated, np.arange(200), np.arange(200, 400)).mean()
        < 1e-3
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
