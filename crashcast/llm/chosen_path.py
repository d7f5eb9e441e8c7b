"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018) over MinHash sketches.

Each run starts with all sets in one bucket. A bucket samples 1 / threshold sketch positions on average and splits by
the values at those positions, so a pair at the threshold collides in one child bucket in expectation. Small buckets
are compared by brute force. The probability that a pair still collides at the maximum depth reached is known, so runs
are added until the target recall is met.

Buckets too large for one task are split across Spark tasks, and the rest locally. Both use the same two steps: remove
the sets close to a pivot, then split the remainder.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64, zeroifnull

from crashcast.llm.batches import (
    Columns,
    batch_builder,
    binary_to_matrix,
    map_groups,
    concat_ranges,
    run_bounds,
)
from crashcast.llm.components import merge_labels
from crashcast.llm.corpus import adaptive_join, checkpoint_and_clean_shuffle
from crashcast.llm.words import GOLDEN, mix64
from crashcast.operators.ranking import top_n_per_group

SKETCH_SIZE = 128
SKETCH_TYPE = np.dtype("<u2")
# The first levels are expanded before the shuffle. The initial run count assumes a depth that is rarely exceeded.
INITIAL_DEPTH = 2
PLANNED_DEPTH = 8
PIVOT_SAMPLE_SIZE = 64
SETS_PER_BATCH = 4096
PATH_SCHEMA = "path long, node long"
EDGE_SCHEMA = "node long, other long, depth int"


def sketch_sets(hashes: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute a MinHash sketch per set of token hashes. A position matches with probability equal to Jaccard similarity.

    Each token probes the positions in its own order, and each position keeps the token that probes it first. A large
    set fills every position in the first round, so the cost is about one probe per token.
    """
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((n_sets, SKETCH_SIZE), sentinel)
    probes = np.zeros(1, np.uint64)
    while len(hashes):
        positions = (
            (hashes >> 48)[:, None] + (hashes >> 56 | 1)[:, None] * probes
        ) % SKETCH_SIZE
        flat_idx = set_ids[:, None] * SKETCH_SIZE + positions.view(np.int64)
        np.minimum.at(
            min_hashes.ravel(),
            flat_idx.ravel(),
            (probes << 48 | (hashes & (2**48 - 1))[:, None]).ravel(),
        )
        is_incomplete = (min_hashes == sentinel).any(1)[set_ids]
        hashes = hashes[is_incomplete]
        set_ids = set_ids[is_incomplete]
        if not probes[0]:
            unique_idx = np.unique(hashes + set_ids.view(np.uint64), return_index=True)[
                1
            ]
            hashes = hashes[unique_idx]
            set_ids = set_ids[unique_idx]
        probes = np.arange(probes[-1] + 1, 2 * probes[-1] + 2, dtype=np.uint64)
    return min_hashes.astype(SKETCH_TYPE)


def _decode_sketches(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return binary_to_matrix(values).view(SKETCH_TYPE)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).sum(-1, dtype=np.uint8)


@dataclass(frozen=True)
class ChosenPath:
    """Search for pairs with Jaccard similarity >= ``threshold``, finding each with probability >= ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999
    brute_force_sets: int = 256
    sets_per_task: int = 50_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be above 0 and up to 1, and the recall between 0 and 1"
            )

    @property
    def _close(self) -> float:
        """The expected Hamming distance between the sketches of a pair at the threshold."""
        return SKETCH_SIZE * (1 - self.threshold)

    @property
    def _reach(self) -> float:
        """The maximum Hamming distance of a candidate pair: the expected distance plus four standard deviations."""
        return self._close + 4 * math.sqrt(self._close * self.threshold)

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed for the target recall if a pair must collide through ``depth`` levels."""
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = 0.0
        for _ in range(depth):
            p_child_miss = 1 - self.threshold * (1 - p_miss)
            p_miss = p_child_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        return math.ceil(math.log(1 - self.recall, p_miss)) if p_miss else 1

    def _split(
        self, paths: np.ndarray, set_ids: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets by one level. Sampled positions depend only on the path, so a whole bucket shares them."""
        n_children = (1 / self.threshold + (mix64(paths) >> 11) / 2**53).astype(
            np.int64
        )
        branches = (concat_ranges(np.ones_like(n_children), n_children)).view(np.uint64)
        hashes = mix64(np.repeat(paths, n_children) + branches * np.uint64(GOLDEN))
        set_ids = np.repeat(set_ids, n_children)
        return mix64(hashes ^ sketches[set_ids, (hashes >> 32) % SKETCH_SIZE]), set_ids

    def _pivot(self, sample: np.ndarray) -> list[int]:
        """Pick at most one sample index at the centre of a dense cluster, which splitting would not separate."""
        n_close = (_hamming_distance(sample[:, None], sample) <= self._close).sum(1)
        return [n_close.argmax()] if n_close.max() >= max(2, len(sample) / 8) else []

    def _around(
        self, pivots: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the sets to remove from the search with the pivot, and the sets to link to it.

        By the triangle inequality, the linked sets include every candidate match of the removed sets.
        """
        distances = _hamming_distance(pivots, sketches)
        return distances <= self._close, distances <= self._close + self._reach

    def _search_in_task(self, members: pa.Table, depth: int) -> Columns:
        nodes, row_idx, set_ids = np.unique(
            members["node"].to_numpy(), return_index=True, return_inverse=True
        )
        sketches = _decode_sketches(members["sketch"])[row_idx]
        paths = members["path"].to_numpy().view(np.uint64)
        labels = np.arange(len(nodes))
        while True:
            order = np.lexsort([mix64(paths + nodes[set_ids].view(np.uint64)), paths])
            paths, set_ids = paths[order], set_ids[order]
            bounds = run_bounds(paths)
            sizes = np.diff(bounds)
            needs_split = np.repeat(sizes > self.brute_force_sets, sizes)
            ends = np.repeat(bounds[1:], sizes)

            left_idx, offset = np.flatnonzero(~needs_split), 1
            while len(left_idx := left_idx[left_idx + offset < ends[left_idx]]):
                unlinked = left_idx[
                    labels[set_ids[left_idx]] != labels[set_ids[left_idx + offset]]
                ]
                matches = unlinked[
                    _hamming_distance(
                        sketches[set_ids[unlinked]],
                        sketches[set_ids[unlinked + offset]],
                    )
                    <= self._reach
                ]
                labels = merge_labels(
                    labels, set_ids[matches], set_ids[matches + offset]
                )
                offset = offset + 1

            for start in bounds[:-1][sizes > self.brute_force_sets]:
                bucket = set_ids[start : ends[start]]
                for pivot in bucket[self._pivot(sketches[bucket[:PIVOT_SAMPLE_SIZE]])]:
                    is_removed, is_linked = self._around(
                        sketches[pivot], sketches[bucket]
                    )
                    labels = merge_labels(
                        labels, bucket[is_linked], np.full(is_linked.sum(), pivot)
                    )
                    needs_split[start : ends[start]] = ~is_removed
            if not needs_split.any():
                # Always emit the first node so the depth is reported even when there are no edges.
                out_idx = np.append(np.flatnonzero(labels != np.arange(len(nodes))), 0)
                return {
                    "node": nodes[out_idx],
                    "other": nodes[labels[out_idx]],
                    "depth": [depth] * len(out_idx),
                }
            (paths, set_ids), depth = (
                self._split(paths[needs_split], set_ids[needs_split], sketches),
                depth + 1,
            )

    def _split_in_spark(self, members: DataFrame) -> DataFrame:
        """Split oversized buckets by one level. Each row has a ``node`` and its next ``path`` or pivot (``other``)."""

        def select_pivot(sample: pa.Table) -> Columns:
            pivot = sample.take(
                pa.array(self._pivot(_decode_sketches(sample["sketch"])), pa.int64())
            )
            return {
                "path": pivot["path"],
                "other": pivot["node"],
                "pivot": pivot["sketch"],
            }

        schema = f"{PATH_SCHEMA}, other long"
        build = batch_builder(schema)

        def split_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sketches = _decode_sketches(batch["sketch"])
                has_pivot = batch["other"].is_valid().to_numpy(False)
                is_removed, is_linked = has_pivot & self._around(
                    _decode_sketches(batch["pivot"]), sketches
                )
                linked = batch.filter(is_linked)
                remaining = np.flatnonzero(~is_removed)
                yield build(
                    {
                        "path": pa.nulls(len(linked)),
                        "node": linked["node"],
                        "other": linked["other"],
                    }
                )
                paths, set_ids = self._split(
                    batch["path"].to_numpy().view(np.uint64)[remaining],
                    remaining,
                    sketches,
                )
                nodes = batch["node"].take(set_ids)
                yield build(
                    {
                        "path": paths.view(np.int64),
                        "node": nodes,
                        "other": pa.nulls(len(nodes)),
                    }
                )

        members = checkpoint_and_clean_shuffle(members)
        samples = top_n_per_group(
            members, ["path"], [xxhash64("path", "node")], PIVOT_SAMPLE_SIZE
        )
        pivots = checkpoint_and_clean_shuffle(
            map_groups(
                samples, ["path"], select_pivot, "path long, other long, pivot binary"
            )
        )
        members = adaptive_join(
            members,
            pivots,
            ["path"],
            spread_by=["node"],
            how="left",
            row_bytes=length("pivot"),
        )
        return checkpoint_and_clean_shuffle(
            members.withColumn("pivot", coalesce("pivot", "sketch")).mapInArrow(
                split_buckets, schema
            )
        )

    def _first_paths(self, sketches: DataFrame, runs: range) -> DataFrame:
        build = batch_builder(PATH_SCHEMA)
        roots = mix64(
            mix64(np.array([self.seed + 1], np.uint64)) + np.array(runs, np.uint64)
        )

        def expand_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                b.slice(i, SETS_PER_BATCH)
                for b in batches
                for i in range(0, len(b), SETS_PER_BATCH)
            ):
                paths = np.tile(roots, len(batch))
                set_ids = np.repeat(np.arange(len(batch)), len(roots))
                for _ in range(INITIAL_DEPTH):
                    paths, set_ids = self._split(
                        paths, set_ids, _decode_sketches(batch["sketch"])
                    )
                yield build(
                    {"path": paths.view(np.int64), "node": batch["node"].take(set_ids)}
                )

        return checkpoint_and_clean_shuffle(
            sketches.mapInArrow(expand_roots, PATH_SCHEMA)
        )

    def _search(self, sketches: DataFrame, runs: range) -> Iterator[DataFrame]:
        """Yield the edges found by the given runs, level by level."""
        paths, depth = self._first_paths(sketches, runs), INITIAL_DEPTH
        while True:
            sizes = checkpoint_and_clean_shuffle(
                paths.groupBy("path").count().filter("count > 1")
            )
            n_members, max_bucket_size = sizes.agg(
                zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
            ).first()
            members = adaptive_join(paths, sizes, ["path"], spread_by=["node"])
            fits_task = col("count") <= self.sets_per_task
            n_shards = max(
                n_members // self.sets_per_task + 1,
                sketches.sparkSession.sparkContext.defaultParallelism,
            )
            shards = (
                members.filter(fits_task)
                .join(sketches, "node")
                .withColumn("shard", pmod("path", lit(n_shards)))
            )
            yield checkpoint_and_clean_shuffle(
                map_groups(
                    shards,
                    ["shard"],
                    lambda shard: self._search_in_task(shard, depth),
                    EDGE_SCHEMA,
                )
            )
            if max_bucket_size <= self.sets_per_task:
                return
            split_rows, depth = (
                self._split_in_spark(members.filter(~fits_task).join(sketches, "node")),
                depth + 1,
            )
            yield split_rows.select(
                "node",
                coalesce("other", "node").alias("other"),
                lit(depth).alias("depth"),
            )
            paths = split_rows.filter("path IS NOT NULL").drop("other")

    def candidate_edges(self, sketches: DataFrame) -> DataFrame:
        """Return sparse edges (``node``, ``other``) connecting all candidate pairs in (``node``, ``sketch``) rows."""
        edge_dfs, n_runs, depth = [], 0, PLANNED_DEPTH
        while n_runs < (required_runs := self.runs_needed(depth)):
            edge_dfs += self._search(
                sketches.select("node", "sketch"), range(n_runs, required_runs)
            )
            edges = reduce(DataFrame.union, edge_dfs)
            n_runs = required_runs
            depth = edges.agg(F.max("depth")).first()[0] or INITIAL_DEPTH
        return edges.drop("depth")
