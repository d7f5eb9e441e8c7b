"""Language-agnostic, document-level statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa

from crashcast.llm.batches import run_bounds
from crashcast.llm.words import Words, ngram_hashes

# ASCII character classes. Unlisted ASCII bytes are symbols, and non-ASCII bytes count as lowercase letters.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\v\f\r",
    "line_break": "\n",
    "stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
}
STATISTIC_NAMES = (
    *(f"{byte_class}_share" for byte_class in (*BYTE_CLASSES, "symbol")),
    "log_words",
    "log_mean_word_length",
    "short_word_share",
    "long_word_share",
    "symbol_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
SYMBOL_CLASS = len(BYTE_CLASSES)
BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(BYTE_CLASSES.values()) if chr(byte) in chars),
            SYMBOL_CLASS,
        )
        for byte in range(128)
    ]
    + [0] * 128,
    np.uint8,
)
HASH_BITS = 40


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate any earlier item and that duplicate the most frequent one."""
    keys = np.sort(
        text_indices << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64)
    )
    bounds = run_bounds(keys)
    run_text_indices = keys[bounds[:-1]] >> HASH_BITS
    duplicate_counts = np.diff(bounds) - 1
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, run_text_indices, duplicate_counts)
    totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return (
        np.bincount(run_text_indices, duplicate_counts, n_texts) / totals,
        max_duplicates / totals,
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per ``STATISTIC_NAMES`` entry. Empty texts get all zeros."""
    n, words = len(texts), Words(texts)
    byte_classes = BYTE_TO_CLASS[words.data]
    sizes = np.diff(words.bounds)
    bins = np.repeat(np.arange(n) * (SYMBOL_CLASS + 1), sizes) + byte_classes
    byte_ratios = (
        np.bincount(bins, minlength=n * (SYMBOL_CLASS + 1)).reshape(n, -1)
        / np.maximum(sizes, 1)[:, None]
    )

    text_indices = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[run_bounds(hashes, text_indices)[:-1]] = False
    word_features = (
        lengths,
        lengths <= 3,
        lengths > 15,
        byte_classes[words.ends - 1] == SYMBOL_CLASS,
        repeats_previous,
    )
    mean_length, *word_ratios = (
        np.bincount(text_indices, values, n) / np.maximum(words.counts, 1)
        for values in word_features
    )

    repeated_words, top_word = _repetition_ratios(hashes, text_indices, n)
    starts, trigram_text_indices = words.gram_starts(3)
    repeated_trigrams, _ = _repetition_ratios(
        ngram_hashes(hashes, 3)[starts], trigram_text_indices, n
    )
    lines = Words(texts, in_word=lambda data: data != ord("\n"))
    repeated_lines, _ = _repetition_ratios(lines.hashes(), lines.owners(), n)
    repetition = (top_word, repeated_words, repeated_trigrams, repeated_lines)
    return np.column_stack(
        [
            byte_ratios,
            np.log1p(words.counts),
            np.log1p(mean_length),
            *word_ratios,
            *repetition,
        ]
    )
