"""Tests for the Pitman-Yor language model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from crashcast.llm.bigram_grid import Grid
from crashcast.llm.franchise import PitmanYor
from crashcast.llm.language_model import language_model_scores
from crashcast.llm.seating import log_stirling_numbers, sample_tables
from tests.llm.samples import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

FAST_SETTINGS = PitmanYor(burn_in=1, samples=2)


def compute_scores_by_id(
    spark, rows, train_filter, settings=FAST_SETTINGS, **layout_options
):
    scores_df = language_model_scores(
        documents(spark, rows), expr(train_filter), settings, **layout_options
    )
    return dict(scores_df.select("doc_id", "score").collect())


def partitions(n):
    """Yield the block sizes of every set partition of n items (table sizes in the Chinese restaurant process)."""
    for sizes in partitions(n - 1) if n > 1 else [[]]:
        yield [*sizes, 1]
        yield from (
            [size + (i == target) for i, size in enumerate(sizes)]
            for target in range(len(sizes))
        )


def test_sampled_table_counts_match_exact_distribution():
    weights = np.zeros(7)
    for sizes in partitions(6):
        weights[len(sizes)] += math.prod(
            0.9 * math.prod(k - 0.7 for k in range(1, size)) for size in sizes
        )
    samples = sample_tables(
        np.full(100_000, 6), np.full(100_000, 0.9), 0.7, np.random.default_rng(0)
    )
    np.testing.assert_allclose(
        np.bincount(samples) / len(samples), weights / weights.sum(), atol=0.006
    )


@pytest.mark.parametrize("pull", [0.01, 5, 100, 5000])
def test_sampled_table_counts_approximate_exact_mean_for_frequent_words(pull):
    log_weights = log_stirling_numbers(0.85, 600)[600] + np.arange(601) * np.log(pull)
    exact_mean = np.average(
        np.arange(601), weights=np.exp(log_weights - log_weights.max())
    )
    samples = sample_tables(
        np.full(20_000, 600), np.full(20_000, pull), 0.85, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.1)


def test_counts_and_base_scores_cover_all_rows_with_salted_cells(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [generate_text(rng, 50) for _ in range(100)] + ["Hot pair " * 200] * 50
        ),
        *make_edge_case_rows(),
    ]
    tokenized = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if doc_id and doc_id % 3
        for token in tokens
    )
    n = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": n,
            "base_score": math.fsum(
                math.log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1)))
                for t in tokens
            ),
        }
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]
    docs_df = documents(spark, rows)
    scores = language_model_scores(
        docs_df, expr("doc_id % 3 != 0"), FAST_SETTINGS, tokens_per_cell=700
    ).toArrow()
    assert_same_rows(scores.select(list(expected[0])), expected)
    np.testing.assert_allclose(
        scores["perplexity"], 10 ** -np.divide(scores["score"], scores["n_tokens"])
    )


def test_multistage_shuffle_scores_match_direct_shuffle(spark):
    rng = random.Random(1)
    rows = list(
        enumerate([generate_text(rng, rng.randrange(200)) for _ in range(80)] + [None])
    )
    direct, multistage = (
        compute_scores_by_id(spark, rows, "doc_id % 3 != 0", fan_out=fan_out)
        for fan_out in (64, 5)
    )
    assert multistage == pytest.approx(direct, rel=1e-12)


def test_multistage_shuffle_reduces_packet_count(spark):
    rng = random.Random(2)
    texts_df = documents(
        spark, [(i, generate_text(rng, 3000)) for i in range(16)], 8
    ).select("doc_id", "text")
    direct, multistage = (
        Grid.plan(texts_df, 10_000, fan_out).token_packets(texts_df).count()
        for fan_out in (64, 8)
    )
    assert multistage == 64 < direct / 4


def test_deterministic_table_counts_give_hand_computed_probabilities(spark):
    settings = PitmanYor(
        discount=0.5,
        strength=1,
        parent_discount=0.25,
        parent_strength=2,
        burn_in=0,
        samples=1,
    )
    scores = compute_scores_by_id(
        spark, [(1, "a b"), (2, "b new")], "doc_id = 1", settings
    )
    p_unseen = (2 + 0.25 * 3) / 4 / 5
    p_seen = 0.75 / 5 + p_unseen
    assert 10 ** scores[1] == pytest.approx(((0.5 + 1.5 * p_seen) / 2) ** 3)
    assert 10 ** scores[2] == pytest.approx(
        (1.5 * p_seen / 2) * (1.5 * p_unseen / 2) * p_seen
    )


def test_text_probabilities_sum_to_one(spark):
    train_rows = [
        (-1 - i, text) for i, text in enumerate(["", "", "a", "b", "a b"] * 400)
    ]
    texts = [""]
    for text in texts:
        texts += (
            [f"{text} {word}" for word in ("a", "b", "unseen")]
            if len(text.split()) < 7
            else []
        )
    scores = compute_scores_by_id(
        spark, train_rows + list(enumerate(texts)), "doc_id < 0"
    )
    assert 0.999 < math.fsum(10 ** scores[i] for i in range(len(texts))) <= 1


def test_shuffling_words_increases_held_out_perplexity(spark):
    rng = random.Random(0)
    walks = [np.cumsum(rng.choices([1, 2], k=40)) % 50 for _ in range(220)]
    texts = [" ".join(f"w{step}" for step in walk) for walk in walks]
    texts += [" ".join(rng.sample(text.split(), 40)) for text in texts[200:]]
    scores_df = language_model_scores(
        documents(spark, list(enumerate(texts))), expr("doc_id < 200")
    )
    ordered, shuffled = np.split(
        np.array(sorted(scores_df.select("doc_id", "perplexity").collect()))[200:, 1], 2
    )
    assert ordered.max() < 3 and shuffled.min() > 50


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    assert compute_scores_by_id(
        spark, [(1, "a b"), (2, None)], "false"
    ) == pytest.approx({1: 0, 2: 0})
    assert compute_scores_by_id(spark, [], "true") == {}
