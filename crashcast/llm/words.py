"""Vectorized word tokenization for batches of texts: word offsets and 64-bit hashes of words and n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from crashcast.llm.batches import to_binary_array, flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in lowercased UTF-8, excluding Latin-1 symbols and general punctuation."""
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    symbols = data[:-1] == 0xC2
    punctuation = (data[:-2] == 0xE2) & (data[1:-1] == 0x80)
    for starts, width in ((symbols, 2), (punctuation, 3)):
        is_word_byte[np.flatnonzero(starts)[:, None] + np.arange(width)] = False
    return is_word_byte


def eight_byte_views(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def fold_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling, using ``combine(left, right, right_length)``."""
    if len(values) < width:
        return values[:0]
    acc, span = values, 1
    for bit in f"{width:b}"[1:]:
        acc = combine(acc[:-span], acc[span:], span)
        span = 2 * span
        if bit == "1":
            acc = combine(acc[:-1], values[span:], 1)
            span = span + 1
    return acc


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a rolling hash of every ``n`` consecutive word hashes, indexed by start position."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, right_length: int
    ) -> np.ndarray:
        return left * np.uint64(pow(GOLDEN, right_length, 2**64)) + right

    return mix64(fold_windows(hashes, n, combine_hashes))


class Words:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans bytes ``bounds[t]`` to ``bounds[t + 1]`` and has
    ``counts[t]`` words, starting at word ``offsets[t]``. ``lower`` lowercases A to Z, and ``in_word`` returns a mask
    of the bytes that belong to words.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        *,
        lower: bool = False,
        in_word: Callable = not_space,
    ):
        data, self.bounds = flatten_bytes(texts)
        self.data = (
            data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
            if lower
            else data
        )
        is_word_byte = in_word(self.data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def gram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the text index of each n-gram. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), np.repeat(
            np.arange(len(ngram_counts)), ngram_counts
        )

    def excerpts(self, start_words: np.ndarray, end_words: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range ``[start_words[i], end_words[i])``, without trailing separators."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[start_words].tolist(), self.ends[end_words - 1].tolist()
            )
        ]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary as bytes."""
        segments = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        encoded = segments.take(np.arange(0, len(segments), 2)).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Hash each word in full, eight bytes at a time."""
        views = eight_byte_views(self.data)
        lengths = self.ends - self.starts
        prefixes = views[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * np.uint64(GOLDEN))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    views[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
