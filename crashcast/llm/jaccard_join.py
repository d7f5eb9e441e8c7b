"""N-gram Jaccard similarity join: find documents whose word shingle sets meet a similarity threshold.

Documents with identical word sequences are deduplicated into one node. The chosen-path search then connects the nodes
into candidate groups, shuffling only their sketches. Texts are shuffled only for these groups, and the similarities
within a group are computed exactly, so no pair below the threshold is ever linked.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, size, spark_partition_id

from crashcast.llm.batches import (
    Columns,
    matrix_to_binary,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
)
from crashcast.llm.chosen_path import ChosenPath, sketch_sets
from crashcast.llm.components import connected_components
from crashcast.llm.corpus import (
    DOCUMENT_KEY,
    adaptive_join,
    with_document_key,
    checkpoint_and_clean_shuffle,
)
from crashcast.llm.links import (
    component_report,
    find_spanning_links,
    count_links,
    deduplicate_by_digest,
    with_block_counts,
    with_components,
)
from crashcast.llm.words import Words, ngram_hashes
from crashcast.operators.ranking import top_n_per_group
from crashcast.workspace import ensure_min_partitions

SHINGLE_WORDS = 5
BLOCK_DOCUMENTS = 1024
BLOCK_WORDS = 500_000
# Shingles shared by more than this fraction of a tile's pairs are counted by matrix product, rarer ones pair by pair.
COMMON_TOKEN_FRACTION = 1 / 256
COLUMNS_PER_BATCH = 2048
PAIRS_PER_BATCH = 1 << 20
SKETCH_SCHEMA = "rank long, text_hash long, n_words long, digest binary, sketch binary"


def _hash_shingles(
    words: Words, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the row index of each. A text with fewer than ``n`` words is one shingle."""
    starts, rows = words.gram_starts(n)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < n))
    short_hashes = [
        xxhash.xxh3_64_intdigest(hashes[words.offsets[row] : words.offsets[row + 1]])
        for row in short_rows
    ]
    return np.append(
        ngram_hashes(hashes, n)[starts], np.array(short_hashes, np.uint64)
    ), np.append(rows, short_rows)


def _sketch_batch(batch: pa.RecordBatch, n: int) -> Columns:
    words = Words(batch["text"], lower=True)
    hashes = words.hashes()
    return {
        "rank": batch["rank"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "digest": [
            xxhash.xxh3_128_digest(doc) if len(doc) else None
            for doc in np.split(hashes, words.offsets[1:-1])
        ],
        "sketch": matrix_to_binary(
            sketch_sets(*_hash_shingles(words, hashes, n), len(batch))
        ),
    }


def _select_set_entries(
    side: np.ndarray, tokens: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of the sets listed in ``side``, and the position in ``side`` of each token's set."""
    positions = np.full(n_sets, -1)
    positions[side] = np.arange(len(side))
    mask = positions[set_ids] >= 0
    return tokens[mask], positions[set_ids[mask]]


def _indicator_matrix(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int, query_tokens: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix marking which ``query_tokens`` each set contains. The entries must be sorted by token."""
    starts = np.searchsorted(tokens, query_tokens)
    counts = np.searchsorted(tokens, query_tokens, "right") - starts
    matrix = np.zeros((n_sets, len(query_tokens)), np.float32)
    matrix[
        set_ids[concat_ranges(starts, counts)],
        np.repeat(np.arange(len(query_tokens)), counts),
    ] = 1
    return matrix


def jaccard_similarities(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, n: int
) -> np.ndarray:
    """Compute the Jaccard similarity matrix of the ``left`` and ``right`` texts. Every text must contain a word."""
    words = Words(texts, lower=True)
    hashes, set_ids = _hash_shingles(words, words.hashes(), n)
    unique_hashes, tokens = np.unique(hashes, return_inverse=True)
    entries = np.sort(tokens * len(texts) + set_ids)
    tokens, set_ids = np.divmod(entries[run_bounds(entries)[:-1]], len(texts))
    left_entries, right_entries = (
        _select_set_entries(side, tokens, set_ids, len(texts)) for side in (left, right)
    )
    n_left, n_right = (
        np.bincount(side[0], minlength=len(unique_hashes))
        for side in (left_entries, right_entries)
    )
    overlap = np.zeros((len(left), len(right)))
    is_common = n_left * n_right > max(1, COMMON_TOKEN_FRACTION * overlap.size)

    common_tokens = np.flatnonzero(is_common)
    for token_batch in np.split(
        common_tokens, range(COLUMNS_PER_BATCH, len(common_tokens), COLUMNS_PER_BATCH)
    ):
        overlap += (
            _indicator_matrix(*left_entries, len(left), token_batch)
            @ _indicator_matrix(*right_entries, len(right), token_batch).T
        )

    rare_indices = np.flatnonzero(~is_common[left_entries[0]])
    right_offsets = counts_to_offsets(n_right)
    for batch in np.split(
        rare_indices,
        run_bounds(
            np.cumsum(n_right[left_entries[0][rare_indices]]) // PAIRS_PER_BATCH
        )[1:-1],
    ):
        n_matches = n_right[left_entries[0][batch]]
        matches = right_entries[1][
            concat_ranges(right_offsets[left_entries[0][batch]], n_matches)
        ]
        np.add.at(
            overlap.ravel(),
            np.repeat(left_entries[1][batch], n_matches) * len(right) + matches,
            1.0,
        )

    sizes = np.bincount(set_ids, minlength=len(texts))
    return overlap / (sizes[left, None] + sizes[right] - overlap)


def _cluster_documents(
    docs: DataFrame,
    search: ChosenPath,
    shingle_words: int,
    block_documents: int,
    *,
    count_all: bool,
) -> DataFrame:
    """Return each row's key and the ``with_components`` columns. Without ``count_all``, ``n_links`` is only a flag."""
    texts = ensure_min_partitions(with_document_key(docs).drop("row"))

    def with_texts(members: DataFrame) -> DataFrame:
        row_bytes = 8 * size("facing") if "facing" in members.columns else 0
        joined = adaptive_join(
            texts,
            checkpoint_and_clean_shuffle(members),
            DOCUMENT_KEY,
            spread_by=[spark_partition_id()],
            row_bytes=row_bytes,
        )
        return top_n_per_group(
            joined.drop(*DOCUMENT_KEY, "n_words"), ["node"], ["group"], 1
        ).drop("rank")

    def compare(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            jaccard_similarities(tile["text"], left, right, shingle_words)
            >= search.threshold
        )

    sketches = checkpoint_and_clean_shuffle(
        map_texts(
            texts, lambda batch: _sketch_batch(batch, shingle_words), SKETCH_SCHEMA
        )
    )
    nodes = deduplicate_by_digest(sketches)
    groups = connected_components(search.candidate_edges(nodes)).withColumnRenamed(
        "component", "group"
    )
    block_fraction = greatest(
        lit(1 / block_documents), least(col("n_words") / BLOCK_WORDS, lit(1.0))
    )
    members = with_block_counts(
        checkpoint_and_clean_shuffle(
            nodes.drop("digest", "sketch").join(groups, "node")
        ),
        block_fraction,
    )
    if count_all:
        links = count_links(with_texts(members), compare)
    else:
        links = find_spanning_links(members, block_fraction, with_texts, compare)
    return with_components(sketches.select(*DOCUMENT_KEY, "digest"), nodes, links)


def jaccard_join(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    *,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

    Returns one row per input row with ``doc_id``, its number of links to other rows (``n_links``), the minimum id in
    its connected component (``class_id``), and whether it has that id (``kept``).

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is one
    shingle, and long texts are not truncated. The threshold is inclusive. A text that is null or has no words is never
    linked. Duplicate rows link to each other, and null ids sort last. Empty input produces empty output, and other
    columns are ignored.
    """
    return component_report(
        _cluster_documents(
            docs, search, shingle_words, block_documents, count_all=True
        ),
        "doc_id",
        "class_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    *,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` component, the one with the minimum id, with all columns unchanged.

    Links are not counted, so documents already known to share a component need not be compared.
    """
    linked = _cluster_documents(
        docs, search, shingle_words, block_documents, count_all=False
    ).filter("n_links > 0")
    linked = checkpoint_and_clean_shuffle(
        linked.select(*DOCUMENT_KEY, "component", "first").distinct()
    )
    rows = adaptive_join(
        with_document_key(docs).drop("text"),
        linked,
        DOCUMENT_KEY,
        spread_by=[spark_partition_id()],
        how="left",
    )
    representatives = top_n_per_group(
        rows.filter("rank = first"), ["component"], ["text_hash"], 1, "place"
    )
    return (
        rows.filter("component IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )
