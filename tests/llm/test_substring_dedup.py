"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import random

import pytest

from crashcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    WHITESPACE_SEPARATORS,
    assert_rows,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ["row.doc_id", "n_words", "n_removed", "text"]


def brute_force_substring_dedup(rows, window):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - window + 1):
            min_rank_by_window.setdefault(tuple(words[i : i + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = (
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_window[tuple(words[i : i + window])] < rank
        )
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.fixture(scope="module")
def rows():
    """Generate near-window-length, nested, overlapping and high-frequency passages, near-duplicates and periodic texts."""
    rng, texts = random.Random(0), []
    for n_words in (49, 50, 51, 130):
        passage = generate_text(rng, n_words).split()
        texts += [
            f"s{n_words}{i} {rng.choice(WHITESPACE_SEPARATORS).join(passage)} e{n_words}{i}"
            for i in range(3)
        ]
    source_words = generate_text(rng, 400).split()
    frequent_passage = generate_text(rng, 64)
    texts += [
        " ".join(
            source_words[(start := rng.randrange(300)) : start + rng.randrange(40, 160)]
        )
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30), 4)} {frequent_passage} {generate_text(rng, rng.randrange(30), 4)}"
        for _ in range(70)
    ]
    texts += [apply_random_edits(rng, " ".join(source_words), 3) for _ in range(8)] + [
        frequent_passage.upper()
    ]
    texts += ["la " * 300, "la " * 50, "la " * 49, "di da " * 90, "da di " * 40]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9100, make_edge_case_rows()[3][1][-9000:]),
    ]


def test_removes_only_windows_seen_in_earlier_documents(spark, rows):
    assert_rows(
        remove_repeated_passages(documents(spark, rows), single_spaces=True),
        COLUMNS,
        brute_force_substring_dedup(rows, 50),
    )


def test_matches_reference_with_small_shards_at_scale(spark, rows, at_scale):
    deduped_df = remove_repeated_passages(
        documents(spark, rows), single_spaces=True, shard_bytes=6000
    )
    assert_rows(deduped_df, COLUMNS, brute_force_substring_dedup(rows, 50))


@pytest.mark.parametrize("window", [2, 7])
def test_matches_reference_on_repetitive_random_texts(spark, window):
    rng = random.Random(window)
    letters = "abcdefghijklmnopqrstu"[: 21 // window]
    rows = [
        (i, " ".join(rng.choices(letters, k=rng.randrange(40)))) for i in range(150)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window=window, single_spaces=True
    )
    assert_rows(deduped_df, COLUMNS, brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_and_original_row(spark):
    docs_df = documents(
        spark, [(1, "a b\tc "), (2, " x\n\na  b c\ny  z a b c"), (3, "  a b")]
    )
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert_rows(
        deduped_df,
        ["row.doc_id", "text"],
        [(1, "a b\tc "), (2, " x\n\ny  z "), (3, "  a b")],
    )
    assert_rows(deduped_df, ["row.*"], docs_df.collect())


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
