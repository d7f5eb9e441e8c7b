"""Verify repeated passages and locate them with sharded Aho-Corasick automata.

The input rows are text segments. Each has a ``route`` key, shared by all segments containing the same word window,
and the ``first`` and ``last`` rank of the documents it occurs in. Routes are hash-partitioned into shards of bounded
size. Each shard verifies which of its windows repeat, groups them into passages, builds an automaton from those
passages and scans its segments with it.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from crashcast.llm.batches import (
    Columns,
    batch_builder,
    map_groups,
    map_texts,
    release_memory,
    run_bounds,
)
from crashcast.llm.corpus import adaptive_join, checkpoint_and_clean_shuffle
from crashcast.llm.words import Words, ngram_hashes

SHARD_BYTES = 2 << 20
PASSAGE_SCHEMA = "shard long, holder long, text string"
OCCURRENCE_SCHEMA = "digest binary, start long, `end` long, holder long"
BYTES_PER_SPAN = 48


def _extract_repeated_passages(segments: pa.Table, window: int) -> Columns:
    """Extract a shard's passages: runs of repeated windows, taken from the earliest document (``holder``) with them.

    Runs are also split wherever an occurrence starts or ends. This guarantees that every occurrence of a repeated
    window lies within an occurrence of a complete passage, and that at most one passage ends at any word.
    """
    segments = segments.sort_by([("first", "ascending"), ("digest", "ascending")])
    words = Words(segments["text"])
    first_ranks = segments["first"].to_numpy()
    last_ranks = segments["last"].to_numpy()
    starts, window_rows = words.gram_starts(window)
    _, first_idx, inverse = np.unique(
        ngram_hashes(words.hashes(), window)[starts],
        return_index=True,
        return_inverse=True,
    )
    is_repeated = first_ranks[window_rows[first_idx[inverse]]] < last_ranks[window_rows]
    positions = starts[is_repeated]
    source_positions = starts[first_idx[inverse[is_repeated]]]

    runs = run_bounds(
        positions - np.arange(len(positions)), positions - source_positions
    )
    split_points = np.sort(
        np.append(source_positions[runs[:-1]], source_positions[runs[1:] - 1] + 1)
    )
    covered = np.flatnonzero(np.bincount(source_positions))
    passage_bounds = run_bounds(np.searchsorted(split_points, covered, "right"))
    begins = covered[passage_bounds[:-1]]
    ends = covered[passage_bounds[1:] - 1] + window
    rows = words.owners()[begins]
    return {
        "shard": segments["shard"].take(rows),
        "holder": first_ranks[rows],
        "text": words.excerpts(begins, ends),
    }


def _find_occurrences(passages: pa.Table, segments: pa.Table) -> Columns:
    """Build a word-level automaton from a shard's passages and return the matching spans in its segments."""
    words = Words(pa.chunked_array(passages["text"].chunks + segments["text"].chunks))
    word_ids = tuple(words.numbered()[0].tolist())
    offsets = words.offsets.tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id in range(len(passages)):
        automaton.add_word(
            word_ids[offsets[passage_id] : offsets[passage_id + 1]], passage_id
        )
    automaton.make_automaton()

    to_scan = (
        enumerate(range(len(passages), len(words.counts))) if len(passages) else ()
    )
    matches = [
        (row, *hit)
        for row, i in to_scan
        for hit in automaton.iter(word_ids[offsets[i] : offsets[i + 1]])
    ]
    rows, last_positions, passage_ids = np.array(matches, np.int64).reshape(-1, 3).T
    starts = last_positions + 1 - words.counts[passage_ids]
    source_ranks = passages["holder"].to_numpy()[passage_ids]
    span_bounds = run_bounds(
        rows, source_ranks, np.cumsum(starts > np.roll(last_positions, 1) + 1)
    )
    return {
        "digest": segments["digest"].take(rows[span_bounds[:-1]]),
        "start": starts[span_bounds[:-1]],
        "end": last_positions[span_bounds[1:] - 1] + 1,
        "holder": source_ranks[span_bounds[:-1]],
    }


def _search_shards(segments: DataFrame, n_shards: int, window: int) -> DataFrame:
    sharded = segments.withColumn("shard", pmod(xxhash64("route"), lit(n_shards))).drop(
        "route"
    )
    passages = checkpoint_and_clean_shuffle(
        map_groups(
            sharded,
            ["shard"],
            lambda shard: _extract_repeated_passages(shard, window),
            PASSAGE_SCHEMA,
        )
    )
    build_batch = batch_builder(OCCURRENCE_SCHEMA)

    def search_shard(shard_passages: pa.Table, shard_segments: pa.Table) -> pa.Table:
        occurrences = pa.table(
            build_batch(_find_occurrences(shard_passages, shard_segments))
        )
        release_memory()
        return occurrences

    cogrouped = passages.groupBy("shard").cogroup(
        sharded.select("shard", "digest", "text").groupBy("shard")
    )
    return cogrouped.applyInArrow(search_shard, OCCURRENCE_SCHEMA)


def _explode_windows(segments: DataFrame, window: int) -> DataFrame:
    """Explode segments into one row per window, each with its own route and the parent's digest in ``whole``."""

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        starts, rows = words.gram_starts(window)
        return {
            **{name: batch[name].take(rows) for name in ("whole", "first", "last")},
            "start": starts - words.offsets[rows],
            "text": [
                b" ".join(text.split())
                for text in words.excerpts(starts, starts + window)
            ],
        }

    schema = "whole binary, first long, last long, start long, text string"
    windows = map_texts(
        segments.withColumnRenamed("digest", "whole"),
        explode_batch,
        schema,
        SHARD_BYTES // window,
    )
    return windows.withColumn("route", xxhash64("text"))


def find_repeated_spans(
    segments: DataFrame, window: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the word spans ``[start, end)`` covered by repeated windows, with their earliest rank as ``holder``.

    An input segment's ``start`` is the index of its first word, and extra columns are passed through. Segments are
    deduplicated before the search. A skewed route that still exceeds ``shard_bytes`` is split into single windows.
    """
    segments = checkpoint_and_clean_shuffle(
        segments.withColumn("digest", unhex(sha2("text", 256)))
    )
    rank_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    deduped = checkpoint_and_clean_shuffle(
        segments.groupBy("route", "digest", "text").agg(*rank_aggs)
    )
    route_stats = deduped.groupBy("route").agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("count")
    )
    is_skewed = (col("bytes") > shard_bytes) & (col("count") > 1)
    n_bytes, n_skewed = route_stats.agg(
        zeroifnull(F.sum("bytes")), count_if(is_skewed)
    ).first()

    n_shards = n_bytes // shard_bytes + 1
    if n_skewed:
        skewed_routes = checkpoint_and_clean_shuffle(
            route_stats.filter(is_skewed).select("route")
        )
        regular, skewed = (
            adaptive_join(
                deduped, skewed_routes, ["route"], spread_by=["digest"], how=how
            )
            for how in ("anti", "inner")
        )
        window_matches = find_repeated_spans(
            _explode_windows(skewed, window), window, shard_bytes
        )
        matches = _search_shards(regular, n_shards, window).unionByName(
            window_matches.withColumnRenamed("whole", "digest")
        )
    else:
        matches = _search_shards(deduped, n_shards, window)

    matches = checkpoint_and_clean_shuffle(
        matches.groupBy("digest").agg(
            collect_list(struct("start", "end", "holder")).alias("spans")
        )
    )
    locations = segments.drop("route", "text", "first", "last").withColumnRenamed(
        "start", "shift"
    )
    spread_by = [*locations.columns, spark_partition_id()]
    row_bytes = size("spans") * BYTES_PER_SPAN
    spans = adaptive_join(
        locations, matches, ["digest"], spread_by=spread_by, row_bytes=row_bytes
    ).select("*", inline("spans"))
    shifted = spans.withColumns(
        {name: col(name) + col("shift") for name in ("start", "end")}
    )
    return shifted.drop("digest", "spans", "shift")
