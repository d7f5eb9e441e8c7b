"""Tests for vectorized word operations and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm.batches import slice_text_batches
from crashcast.llm.components import connected_components
from crashcast.llm.words import Words, fold_windows, ngram_hashes
from crashcast.workspace import create_local_dataframe
from tests.llm.samples import split_words

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "B", "é", "\x00", "a" * 23, " ", "\n", "\x0b", "\x1c"])
    ).map("".join)
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_and_hashes_words_without_collisions(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    word_ids, vocabulary = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert list(words.counts) == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@pytest.mark.parametrize("width", [1, 2, 5, 17, 50, 400])
def test_rolling_min_and_ngram_hashes_cover_full_window(width):
    values = np.tile(
        np.random.default_rng(0).integers(2**63, size=7, dtype=np.uint64), 40
    )
    values[100] = 1
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert list(fold_windows(values, width, lambda a, b, _: np.minimum(a, b))) == list(
        map(min, windows)
    )
    hashes = ngram_hashes(values, width)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_batch_slices_have_bounded_size_and_preserve_all_rows():
    texts = ["a" * size for size in (0, 30, 30, 500, 0, 10, 90, 90)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert (
        sum(slices, []) == texts
        and max(len("".join(slice_texts[:-1])) for slice_texts in slices) <= 100
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, at_scale):
    rng = random.Random(0)
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, 1001 + i) for i in range(200)]
    pairs = [(2000 + 2 * i, 2001 + 2 * i) for i in range(20)]
    edges = rng.sample(chain + star + pairs + star + [(7, 7), (5000, 5000)], 572)
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(151), range(1000, 1201), *pairs]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(list, expected)
    )
