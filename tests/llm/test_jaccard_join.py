"""Tests for the n-gram Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crashcast.llm.chosen_path import ChosenPath, sketch_sets
from crashcast.llm.components import connected_components
from crashcast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from crashcast.llm.links import find_spanning_links, with_block_counts
from tests.llm.samples import (
    assert_rows,
    brute_force_components,
    documents,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def rows():
    """Return pairs near the threshold, a chain, a dense cluster, exact duplicates and texts that share a passage."""
    rng, texts = random.Random(0), []
    for _ in range(50):
        texts += [
            original := generate_text(rng, rng.randrange(20, 200)),
            apply_random_edits(rng, original, rng.randrange(1, 5)),
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    cluster_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    unique_words = [f"u{i}" for i in range(14)]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(3)) for _ in range(130)
    ]
    texts += [f"{passage} {generate_text(rng, 60)}" for _ in range(60)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:12]),
        "two words",
        "TWO\n words",
        "words two",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows):
    tokenized = (split_words(lower_ascii(text)) for _, text in rows)
    ngram_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    adjacency = [
        [5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b)) > 0 for b in ngram_sets]
        for a in ngram_sets
    ]
    return brute_force_components([doc_id for doc_id, _ in rows], adjacency)


def test_links_and_components_match_brute_force(spark, rows, expected):
    assert_rows(jaccard_join(documents(spark, rows)), ["*"], expected)


def test_distributed_bucket_splitting_and_tiling_preserve_all_links(
    spark, rows, expected
):
    search = ChosenPath(brute_force_sets=4, sets_per_task=40)
    assert_rows(
        jaccard_join(documents(spark, rows), search, block_documents=20),
        ["*"],
        expected,
    )


def get_kept_ids(expected):
    """Return the IDs to keep. Duplicates of a linked row share a cluster; each unlinked row forms its own."""
    rows = [
        *{row for row in expected if row[1]},
        *(row for row in expected if not row[1]),
    ]
    return [(doc_id,) for doc_id, _, _, is_kept in rows if is_kept]


def test_keeps_one_complete_row_per_cluster(spark, rows, expected, at_scale):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    assert_rows(deduped_df, ["doc_id"], get_kept_ids(expected))


def test_keeps_same_rows_when_clusters_span_many_blocks(spark, rows, expected):
    assert_rows(
        drop_near_duplicates(documents(spark, rows), block_documents=2),
        ["doc_id"],
        get_kept_ids(expected),
    )


def test_connects_dense_cluster_without_comparing_all_pairs(spark):
    n_compared = spark.sparkContext.accumulator(0)
    block_fraction = lit(1 / 20)

    def compare(tile, left, right):
        """Link every pair of nodes, except that node 0 links only to node 1."""
        n_compared.add(len(left) * len(right))
        left_nodes = tile["node"].to_numpy()[left, None]
        right_nodes = tile["node"].to_numpy()[right]
        return (left_nodes * right_nodes > 0) | (left_nodes + right_nodes == 1)

    members_df = with_block_counts(
        spark.range(2000).selectExpr("id AS node", "0L AS group", "1L AS copies"),
        block_fraction,
    )
    components_df = connected_components(
        find_spanning_links(members_df, block_fraction, lambda df: df, compare)
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [2000]
    assert n_compared.value < 2000 * 60


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketch_match_rate_approximates_jaccard_similarity(size):
    tokens = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    token_sets = tokens, tokens[:, size // 5 :]
    full, subset = (
        sketch_sets(sets.ravel(), np.arange(200).repeat(sets.shape[1]), 200)
        for sets in token_sets
    )
    assert (full == subset).mean() == pytest.approx(0.8, abs=0.01) and (
        full == subset
    ).mean(1).std() < 0.042


def test_runs_needed_increases_with_depth_and_recall():
    assert (
        ChosenPath(recall=0.83).runs_needed(1)
        == 1
        < ChosenPath(recall=0.85).runs_needed(1)
    )
    assert (
        ChosenPath().runs_needed(3) < ChosenPath().runs_needed(12)
        and ChosenPath(threshold=1).runs_needed(9) == 1
    )


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
