"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "digest",
    "score",
    "label",
    "length",
    "spans",
    "first",
    "node",
    "shard",
    "n_words",
    "count",
)
WHITESPACE_SEPARATORS = (" ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(rng, n_words, vocab_size=3000):
    """Generate text with Zipf-like word frequencies, including some accented and capitalized words."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(f"{'wéW'[n % 3]}{'abcdefg'[n % 7] * (n % 11)}{n}" for n in word_ids)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts; null, repeated and extreme IDs; and duplicates."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, generate_text(rng, 40_000)),
        (9005, "x" * 30_000),
        (9006, "É ẞ İ     \x1c 😀 \x00"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(rng, 60)),
        (None, duplicate_text),
        (None, null_id_text),
        (None, None),
        (-(2**63), "the smallest id"),
    ]


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with internal ones."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([f"{name} of {i}" if i else None for i in ids], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def assert_rows(result_df, columns, expected):
    assert sort_rows(result_df.select(*columns).collect()) == sort_rows(expected)


def brute_force_components(ids, adjacency):
    """Return (ID, degree, minimum ID in its component, whether it has that ID) per row of an adjacency matrix."""
    sort_keys = [float("inf") if i is None else i for i in ids]
    neighbors = [
        [j for j, linked in enumerate(row) if linked and i != j]
        for i, row in enumerate(adjacency)
    ]
    min_ids = {}
    for start in sorted(range(len(ids)), key=sort_keys.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = ids[start]
                stack += neighbors[node]
    return [
        (row_id, len(neighbors[node]), min_ids[node], min_ids[node] == row_id)
        for node, row_id in enumerate(ids)
    ]


def generate_tokenizer_fuzz_text(rng):
    """Generate deliberately garbled text from fragments that tokenizers must or must not split on."""
    fragments = [
        *WHITESPACE_SEPARATORS,
        *"aZé×ß'stdm1٣.,-< \u0085 　\x1c\x00́漢😀",
        "'ll",
        "'re",
        " the",
        "<|endoftext|>",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(14)))
