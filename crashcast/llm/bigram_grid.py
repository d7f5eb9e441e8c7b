"""2D partitioning of a corpus's bigrams into a square grid of bounded-size cells.

The vocabulary is split into one shard per grid row. A bigram's row is its context's shard and its column is its
word's shard. This spreads the bigrams of even the most frequent word over many cells, and each cell needs statistics
from only two shards. Numeric columns are shuffled as compressed arrays rather than one row per token.

Each task routes its tokens to a bounded number of destinations, so these arrays stay long regardless of the cell
count. Large grids therefore shuffle tokens in multiple rounds, through progressively narrower cell ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from crashcast.llm.batches import (
    Columns,
    batch_builder,
    map_groups,
    map_texts,
    run_bounds,
)
from crashcast.llm.corpus import checkpoint_and_clean_shuffle
from crashcast.llm.words import Words

# Key of the end-of-text token, also used as the context of a text's first word.
BOUNDARY = 0
SHORT_KEYS = 1 << 19
MIN_GRID_SIDE = 8
TOKENS_PER_CELL = 2_500_000
FAN_OUT = 256
SLICE_BYTES = 6 << 20
CHUNK_TOKENS = 1 << 20
PACKET_SCHEMA = "cell long, arrays array<binary>"


def pack(arrays: Iterable[np.ndarray]) -> list[bytes]:
    """Split integer arrays into byte planes and compress them with Zstandard."""
    packed = []
    for values in (np.ascontiguousarray(array, "<i8").view("<u8") for array in arrays):
        byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
        planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
        packed.append(
            bytes([byte_width])
            + zstandard.compress(np.ascontiguousarray(planes).ravel(), 1)
        )
    return packed


def unpack(packed: pa.ListScalar) -> list[np.ndarray]:
    """Decompress arrays encoded by ``pack``."""
    arrays = []
    for payload in packed.as_py():
        planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
            payload[0], -1
        )
        values = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        arrays.append(values.view("<i8").ravel())
    return arrays


class Pairs(NamedTuple):
    """Distinct bigrams: ``counts[i]`` is the training count of ``(contexts[context_of[i]], words[word_of[i]])``."""

    contexts: np.ndarray
    words: np.ndarray
    context_of: np.ndarray
    word_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> "Pairs":
        """Sum the counts by (context, word) key. The result does not depend on input order."""
        (context_idx, contexts), (word_idx, words) = pd.factorize(
            contexts, sort=True
        ), pd.factorize(words, sort=True)
        codes, pair_idx = np.unique(
            context_idx * len(words) + word_idx, return_inverse=True
        )
        totals = np.bincount(pair_idx, counts, len(codes)).astype(np.int64)
        return cls(contexts, words, *np.divmod(codes, max(len(words), 1)), totals)

    def keys(
        self, selector: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context keys, word keys and counts of the selected bigrams."""
        return (
            self.contexts[self.context_of[selector]],
            self.words[self.word_of[selector]],
            self.counts[selector],
        )


class Tokens(NamedTuple):
    """Word and context keys for a batch of tokens. ``rows`` maps each token to its row in the ``documents`` columns."""

    contexts: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    documents: list[np.ndarray]

    def packet(self, indices: np.ndarray) -> list[bytes]:
        """Serialize the selected tokens: per-document values and token counts, then context and word keys."""
        doc_bounds = run_bounds(self.rows[indices])
        doc_columns = [
            values[self.rows[indices[doc_bounds[:-1]]]] for values in self.documents
        ]
        return pack(
            [
                *doc_columns,
                np.diff(doc_bounds),
                self.contexts[indices],
                self.words[indices],
            ]
        )

    @classmethod
    def of(cls, packets: list[list[np.ndarray]]) -> "Tokens":
        """Concatenate unpacked packets into one batch of tokens."""
        *doc_columns, n_tokens, contexts, words = map(np.concatenate, zip(*packets))
        return cls(
            contexts, words, np.arange(len(n_tokens)).repeat(n_tokens), doc_columns
        )


def _coalesce_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Merge consecutive packets with the same destination into bounded-size chunks."""
    packets = (
        packet
        for batch in batches
        for packet in zip(batch["cell"].to_pylist(), batch["arrays"])
    )
    for _, group in groupby(packets, key=lambda packet: packet[0]):
        buffer, n_buffered_tokens = [], 0
        for _, arrays in group:
            if n_buffered_tokens >= CHUNK_TOKENS:
                yield Tokens.of(buffer)
                buffer, n_buffered_tokens = [], 0
            buffer.append(unpack(arrays))
            n_buffered_tokens += len(buffer[-1][-1])
        yield Tokens.of(buffer)


@dataclass(frozen=True)
class Grid:
    """A ``side`` x ``side`` grid. ``common`` holds the hashes of the most frequent words, which are keyed by rank.

    All other words are keyed by hash. The short rank keys only improve compression; no words are dropped.
    """

    side: int
    common: Broadcast
    fan_out: int

    @classmethod
    def plan(cls, texts_df: DataFrame, tokens_per_cell: int, fan_out: int) -> "Grid":
        """Size the grid from the corpus token count and broadcast the hashes of the most frequent words."""
        if fan_out < 2:
            raise ValueError(
                "Tokens must be dealt to at least two destinations at a time"
            )

        def count_words(batch: pa.RecordBatch) -> Columns:
            hashes, counts = np.unique(
                Words(batch["text"], lower=True).hashes().view(np.int64),
                return_counts=True,
            )
            # The null hash carries the total token count, so it sorts first.
            hashes_with_total = pa.concat_arrays(
                [pa.array(hashes[counts > 1]), pa.nulls(1, pa.int64())]
            )
            return {
                "hash": hashes_with_total,
                "uses": np.append(counts[counts > 1], counts.sum() + len(batch)),
            }

        partial_counts_df = map_texts(
            texts_df, count_words, "hash long, uses long", SLICE_BYTES
        )
        counts_df = partial_counts_df.groupBy("hash").agg(F.sum("uses").alias("uses"))
        top_words = checkpoint_and_clean_shuffle(
            counts_df.orderBy(desc("uses"), "hash").limit(SHORT_KEYS)
        ).toArrow()
        n_tokens = top_words["uses"].to_numpy().max(initial=0)
        side = max(MIN_GRID_SIDE, math.ceil(math.sqrt(n_tokens / tokens_per_cell)))
        hashes = top_words["hash"].drop_null().to_numpy().view(np.uint64)
        return cls(
            side,
            texts_df.sparkSession.sparkContext.broadcast(pd.Index(hashes)),
            fan_out,
        )

    def _tokens(self, batch: pa.RecordBatch) -> Tokens:
        """Tokenize the ``text`` column, keeping the other columns as per-document values."""
        words = Words(batch["text"], lower=True)
        hashes = words.hashes()
        ranks = self.common.value.get_indexer(hashes) + 1
        keys = np.where(ranks > 0, ranks, (hashes >> 2 | 1 << 62).view(np.int64))
        keys = np.insert(keys, words.offsets[1:], BOUNDARY)
        doc_columns = [
            column.to_numpy(False) for column in batch.drop_columns("text").columns
        ]
        return Tokens(
            np.roll(keys, 1),
            keys,
            np.repeat(np.arange(len(batch)), words.counts + 1),
            doc_columns,
        )

    def _by_range(self, tokens: Tokens, span: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first cell and the ordered token indices of each non-empty range of ``span`` cells."""
        cells = tokens.contexts % self.side * self.side + tokens.words % self.side
        range_ids = cells.astype(np.min_scalar_type(self.side**2)) // span
        order = np.argsort(range_ids, kind="stable")
        for indices in np.split(order, run_bounds(range_ids[order])[1:-1]):
            yield int(range_ids[indices[0]]) * span, indices

    def _map_tokens(
        self,
        texts_df: DataFrame,
        func: Callable[[Tokens], Columns],
        schema: str,
        span: int,
    ) -> DataFrame:
        """Apply a function to all tokens, in chunks that each cover at most ``fan_out`` ranges of ``span`` cells."""
        if span * self.fan_out >= self.side**2:
            return map_texts(
                texts_df, lambda batch: func(self._tokens(batch)), schema, SLICE_BYTES
            )
        build_batch = batch_builder(schema)
        packets_df = (
            self.token_packets(texts_df, span * self.fan_out)
            .hint("rebalance", "cell")
            .sortWithinPartitions("cell")
        )
        return packets_df.mapInArrow(
            lambda batches: map(build_batch, map(func, _coalesce_packets(batches))),
            schema,
        )

    def count_pairs(self, texts_df: DataFrame) -> DataFrame:
        """Count bigrams per ``cell``: all ``Pairs`` as ``arrays``, the ``repeated`` subset and the total ``tokens``.

        Only rows with ``learn`` set contribute to bigram counts, but bigrams from other rows are still included.
        """

        def count_bigrams(tokens: Tokens) -> Columns:
            is_train = tokens.documents[0][tokens.rows]
            cells, indices = zip(*self._by_range(tokens, 1))
            arrays = [
                pack(
                    Pairs.of(
                        tokens.contexts[idx], tokens.words[idx], is_train[idx]
                    ).keys()
                )
                for idx in indices
            ]
            return {"cell": cells, "arrays": arrays, "tokens": list(map(len, indices))}

        def merge_counts(packets: pa.Table) -> Columns:
            pairs = Pairs.of(*map(np.concatenate, zip(*map(unpack, packets["arrays"]))))
            return {
                "cell": packets["cell"][:1],
                "arrays": [pack(pairs)],
                "repeated": [pack(Pairs.of(*pairs.keys(pairs.counts > 1)))],
                "tokens": [packets["tokens"].to_numpy().sum()],
            }

        packets_df = self._map_tokens(
            texts_df.select("learn", "text"),
            count_bigrams,
            f"{PACKET_SCHEMA}, tokens long",
            1,
        )
        return checkpoint_and_clean_shuffle(
            map_groups(
                packets_df,
                ["cell"],
                merge_counts,
                f"{PACKET_SCHEMA}, repeated array<binary>, tokens long",
            )
        )

    def token_packets(self, texts_df: DataFrame, span: int = 1) -> DataFrame:
        """Pack all tokens into ``arrays`` with ``Tokens.packet``, keyed by the first ``cell`` of each ``span``."""

        def route_tokens(tokens: Tokens) -> Columns:
            cells, indices = zip(*self._by_range(tokens, span))
            return {"cell": cells, "arrays": list(map(tokens.packet, indices))}

        return self._map_tokens(texts_df, route_tokens, PACKET_SCHEMA, span)
