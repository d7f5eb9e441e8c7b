"""Substring deduplication: remove every passage that already occurs in an earlier document.

Scanning each document with every automaton would cost the corpus size times the number of shards. Instead, each word
window gets an anchor (a minimizer): the minimum hash of its shorter n-grams, so identical windows have the same anchor.
All documents are scanned, and each segment of consecutive windows is shuffled only to the shard that owns its anchors.
Segments whose anchors occur in no other document cannot match and are filtered out before that shuffle.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    get,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from crashcast.llm.batches import (
    Columns,
    batch_builder,
    map_texts,
    run_bounds,
    slice_text_batches,
)
from crashcast.llm.corpus import (
    DOCUMENT_KEY,
    adaptive_join,
    with_document_key,
    checkpoint_and_clean_shuffle,
)
from crashcast.llm.passages import BYTES_PER_SPAN, SHARD_BYTES, find_repeated_spans
from crashcast.llm.words import Words, fold_windows, ngram_hashes
from crashcast.workspace import ensure_min_partitions

WINDOW_WORDS = 50
# Rare anchors share a route with their neighbours in the earliest document, so duplicated text stays in long segments.
RARE_ANCHOR_USES = 32
SEGMENT_WORDS = 2048
ANCHOR_SCHEMA = "rank long, text_hash long, anchor long, start int, `end` int"
SEGMENT_SCHEMA = "rank long, text_hash long, route long, start long, text string"
CLEANED_TEXT_SCHEMA = "text string, n_words long, n_removed long"


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> Columns:
    """Return each run ``[start, end)`` of consecutive windows that share an anchor."""
    words = Words(batch["text"])
    ngram_size = -(-window // 3)
    starts, window_rows = words.gram_starts(window)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    anchors = fold_windows(
        hashes, window - ngram_size + 1, lambda left, right, _: np.minimum(left, right)
    )[starts]
    runs = run_bounds(anchors, window_rows)
    rows = window_rows[runs[:-1]]
    run_starts = starts[runs[:-1]] - words.offsets[rows]
    keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
    return {
        **keys,
        "anchor": anchors[runs[:-1]].view(np.int64),
        "start": run_starts,
        "end": run_starts + np.diff(runs),
    }


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge contiguous window runs that share a route. ``runs`` must be sorted."""

    def is_boundary(left: Column, right: Column) -> Column:
        return coalesce(
            (left["end"] != right["start"]) | (left["route"] != right["route"]),
            lit(True),
        )

    first_runs = F.filter(runs, lambda run, i: is_boundary(get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, get(runs, i + 1)))
    return zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _route_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the candidate window ``spans`` and their routes for each document that shares an anchor with another."""
    anchors = checkpoint_and_clean_shuffle(
        map_texts(texts, lambda batch: _find_anchor_runs(batch, window), ANCHOR_SCHEMA)
    )
    locality_key = xxhash64(F.min("rank"), floor(F.min("start") / SEGMENT_WORDS))
    routes = anchors.groupBy("anchor").agg(
        when(count("*") <= RARE_ANCHOR_USES, locality_key)
        .otherwise(col("anchor"))
        .alias("route"),
        (F.min("rank") < F.max("rank")).alias("is_shared"),
    )
    routes = checkpoint_and_clean_shuffle(routes.filter("is_shared").drop("is_shared"))
    routed = adaptive_join(
        anchors,
        routes,
        ["anchor"],
        spread_by=["rank", spark_partition_id()],
        few_match=True,
    )
    sorted_runs = sort_array(collect_set(struct("start", "end", "route")))
    runs = routed.groupBy(*DOCUMENT_KEY).agg(sorted_runs.alias("runs"))
    return checkpoint_and_clean_shuffle(
        runs.select(*DOCUMENT_KEY, _merge_adjacent_runs(col("runs")).alias("spans"))
    )


def _with_spans(df: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    row_bytes = size("spans") * BYTES_PER_SPAN
    spread_by = [spark_partition_id()]
    return adaptive_join(
        df,
        spans,
        DOCUMENT_KEY,
        spread_by=spread_by,
        how=how,
        row_bytes=row_bytes,
        few_match=True,
    )


def _flatten_spans(spans: pa.Array, fields: Sequence[str]) -> list[np.ndarray]:
    """Flatten span lists into an array of parent row indices, followed by one array per requested field."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    return [
        np.repeat(np.arange(len(spans)), counts),
        *(spans.flatten().field(name).to_numpy() for name in fields),
    ]


def _extract_segments(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words(batch["text"])
    rows, starts, ends, routes = _flatten_spans(
        batch["spans"], ("start", "end", "route")
    )
    text = words.excerpts(
        words.offsets[rows] + starts, words.offsets[rows] + ends + window - 1
    )
    return {
        **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
        "route": routes,
        "start": starts,
        "text": text,
    }


def _remove_spans(batch: pa.RecordBatch, single_spaces: bool) -> Columns:
    words = Words(batch["text"])
    rows, starts, ends = _flatten_spans(batch["spans"], ("start", "end"))
    n_starts, n_ends = (
        np.bincount(words.offsets[rows] + pos, minlength=len(words.starts) + 1)
        for pos in (starts, ends)
    )
    removed = np.flatnonzero(np.cumsum(n_starts - n_ends))
    word_rows = words.owners()[removed]
    runs = run_bounds(removed - np.arange(len(removed)), word_rows)

    data = words.data.tobytes()
    byte_offsets = np.append(words.starts, len(words.data))
    keep_bounds = [[start] for start in words.bounds[:-1].tolist()]
    for row, first, last in zip(
        word_rows[runs[:-1]], removed[runs[:-1]], removed[runs[1:] - 1]
    ):
        keep_bounds[row] += byte_offsets[first], byte_offsets[last + 1]
    cleaned = (
        b"".join(data[a:b] for a, b in batched([*bounds, end], 2))
        for bounds, end in zip(keep_bounds, words.bounds[1:])
    )
    return {
        "text": (
            [b" ".join(text.split()) for text in cleaned]
            if single_spaces
            else list(cleaned)
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(word_rows, minlength=len(batch)),
    }


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    single_spaces: bool = False,
    shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its deduplicated ``text``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace are
    removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id. Matches are
    evaluated against the original input. ``single_spaces`` joins the remaining words with a single space.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document or between rows with
    the same id are preserved, and null ids sort last. Empty input produces empty output, and other columns are passed
    through unchanged in ``row``.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    keyed_docs = with_document_key(ensure_min_partitions(docs))
    texts = keyed_docs.drop("row")
    routed = _with_spans(texts, _route_candidate_spans(texts, window), "inner")
    segments = map_texts(
        routed, lambda batch: _extract_segments(batch, window), SEGMENT_SCHEMA
    )
    matches = find_repeated_spans(
        segments.withColumns({"first": col("rank"), "last": col("rank")}),
        window,
        shard_bytes,
    )
    duplicate_spans = matches.filter("holder < rank").groupBy(*DOCUMENT_KEY)
    duplicate_spans = checkpoint_and_clean_shuffle(
        duplicate_spans.agg(collect_set(struct("start", "end")).alias("spans"))
    )

    build_batch = batch_builder(CLEANED_TEXT_SCHEMA)

    def clean_text(text: pa.Array, spans: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": text, "spans": spans})])
        return pa.concat_batches(
            [build_batch(_remove_spans(batch, single_spaces)) for batch in slices]
        ).to_struct_array()

    cleaned = arrow_udf(clean_text, CLEANED_TEXT_SCHEMA)("text", "spans").alias(
        "remains"
    )
    return (
        _with_spans(keyed_docs, duplicate_spans, "left")
        .select("row", cleaned)
        .select("row", "remains.*")
    )
