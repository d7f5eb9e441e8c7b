"""Tests for caching token IDs by chunk. Texts are synthetic, and each token ID is a Unicode code point."""

import tracemalloc

import pyarrow as pa
import pytest

from crashcast.llm import token_cache
from crashcast.llm.token_cache import CompactCache


def by_character(chunks):
    return [chunk.encode("utf-32-le") for chunk in chunks]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
@pytest.mark.parametrize("hash_function", [hash, len])
def test_token_ids_are_correct_regardless_of_capacity_and_hash_collisions(
    monkeypatch, max_bytes, hash_function
):
    monkeypatch.setattr(token_cache, "hash", hash_function, raising=False)
    cache = CompactCache(max_bytes)
    for texts in (
        ["one two six", "", "two één"],
        [""],
        ["six ten two one"],
        ["one two six"],
    ):
        ids, offsets = cache.encode(pa.array(texts), by_character)
        assert [
            ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ] == by_character(texts)


def test_chunks_are_encoded_once_and_cached_without_per_chunk_objects():
    def fail_on_cache_miss(chunks):
        raise AssertionError(f"{len(chunks)} chunks were forgotten")

    texts = pa.array([" ".join(map(str, range(50_000)))])
    cache = CompactCache()
    tracemalloc.start()
    cache.encode(texts, by_character)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 20 * 50_000
    assert [cache.encode(texts, fail_on_cache_miss)[0].tobytes()] == by_character(
        texts.to_pylist()
    )
