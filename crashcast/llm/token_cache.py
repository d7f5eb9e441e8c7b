"""Chunk-level token caching, so that a byte-level tokenizer encodes each distinct chunk once per worker."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashcast.llm.batches import to_binary_array, flatten_bytes
from crashcast.llm.words import not_space

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 96 << 20
BYTES_PER_ENTRY = 120
COMPACT_CACHE_BYTES = 24 << 20
# UTF-8 lead bytes of non-ASCII whitespace.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
IS_NON_SPACE_START = np.array(
    [byte > 0x20 and byte not in SPACE_LEAD_BYTES for byte in range(256)]
)
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Whether a byte completes a Latin-1 letter after the lead byte 0xC3.
ENDS_ACCENTED_LETTER = np.array(
    [0x80 <= byte < 0xC0 and chr(byte + 0x40).isalpha() for byte in range(256)]
)


def new_cache() -> dict:
    """Create an empty cache. When part of a broadcast variable, it persists across tasks on the same worker."""
    return {"ids": {}, "bytes": 0}


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the standard byte-level pre-tokenizer regex ends a match, regardless of wider context.

    Boundaries fall before the last whitespace character preceding a word, after that character unless it is a space,
    and after a Latin letter followed by a non-letter ASCII character.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    non_letters = np.flatnonzero(
        ((data | 0x20) - np.uint8(ord("a")) >= 26) & (data < 0x80)
    )
    current, prev, prev2, following = (
        data.take(non_letters + shift, mode="clip") for shift in (0, -1, -2, 1)
    )
    # Always split between texts: the byte after the end of one text belongs to the next.
    is_boundary[text_offsets] = True
    precedes_word = (
        ~not_space(current)
        & IS_NON_SPACE_START[following]
        & ~is_boundary[non_letters + 1]
    )
    is_boundary[non_letters] |= (
        precedes_word | IS_LETTER[prev] | (ENDS_ACCENTED_LETTER[prev] & (prev2 == 0xC3))
    )
    is_boundary[non_letters[precedes_word & (current != 0x20)] + 1] = True
    return np.flatnonzero(is_boundary)


def _encode_distinct_chunks(
    texts: pa.Array, get_token_ids: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    chunk_offsets = _find_chunk_boundaries(data, text_offsets)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    ids, id_offsets = flatten_bytes(
        get_token_ids(chunks.dictionary).take(chunks.indices)
    )
    return (
        ids.view(ID_TYPE),
        id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_TYPE.itemsize,
    )


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[list[str]], list[bytes]], cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets delimiting each text's ids.

    Texts are split only where the tokenizer would also split them, so the result matches encoding each text whole.
    ``encode`` must return each chunk's token ids as packed ``ID_TYPE`` bytes.
    """

    def get_token_ids(chunks: pa.Array) -> pa.Array:
        if cache["bytes"] > CACHE_BYTES:
            cache.update(new_cache())
        distinct = chunks.to_numpy(zero_copy_only=False)
        encoded = list(map(cache["ids"].get, distinct))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            misses,
            encode([chunk.decode(errors="replace") for chunk in distinct[misses]]),
        ):
            encoded[i] = cache["ids"][distinct[i]] = ids
            cache["bytes"] += BYTES_PER_ENTRY + len(distinct[i]) + len(ids)
        return pa.array(encoded, pa.large_binary())

    return _encode_distinct_chunks(texts, get_token_ids)


class CompactCache:
    """Token id cache backed by flat arrays, for encoders that do not need single-chunk lookups.

    Chunks are looked up by hash and then checked for equality, so a hash collision only causes a chunk to be re-encoded.
    """

    def __init__(self, max_bytes: int = COMPACT_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._chunks = self._ids = pa.array([b""], pa.large_binary())
        self._hashes, self._places = np.zeros(1, np.int64), np.zeros(1, np.int32)

    def _ids_of(
        self, encode: Callable[[list[str]], list[bytes]], chunks: pa.Array
    ) -> pa.Array:
        if (
            sum(
                array.nbytes
                for array in (self._chunks, self._ids, self._hashes, self._places)
            )
            > self._max_bytes
        ):
            self._clear()
        distinct = chunks.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, distinct), np.int64, len(distinct))
        order = hashes.argsort()
        indices = np.empty(len(distinct), np.int32)
        slots = np.searchsorted(self._hashes, hashes[order])
        indices[order] = self._places.take(slots, mode="clip")
        is_miss = pc.not_equal(self._chunks.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )[order]
        if len(misses := order[is_miss]):
            ids = pa.array(
                encode([chunk.decode(errors="replace") for chunk in distinct[misses]]),
                pa.large_binary(),
            )
            indices[misses] = len(self._chunks) + np.arange(len(misses))
            self._chunks, self._ids, self._hashes, self._places = (
                _concat_arrays(self._chunks, chunks.take(misses)),
                _concat_arrays(self._ids, ids),
                np.insert(self._hashes, slots[is_miss], hashes[misses]),
                np.insert(self._places, slots[is_miss], indices[misses]),
            )
        return self._ids.take(indices)

    def encode(
        self, texts: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids and offsets as ``encode_by_chunks``, using this cache."""
        return _encode_distinct_chunks(texts, partial(self._ids_of, encode))


def _concat_arrays(values: pa.Array, new_values: pa.Array) -> pa.Array:
    # Use the system memory pool: Arrow's default allocator would retain the memory of each discarded copy.
    return pa.concat_arrays([values, new_values], pa.system_memory_pool())
