"""Pack tokenized documents into training sequences using best-fit decreasing.

Pieces are processed from longest to shortest, and each is assigned to the open sequence with the smallest remaining
capacity that fits it. Pieces of equal length are interchangeable, so the packing plan is computed from the length
histogram, whose size is bounded by the sequence capacity. Each piece is then matched to the plan by its position among
pieces of the same length. The result equals a single sequential pass over the corpus, with no loss from sharding.
"""

import os
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crashcast.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_texts_per_task,
    counts_to_offsets,
    concat_ranges,
)
from crashcast.llm.corpus import BYTES_PER_NARROW_ROW, texts
from crashcast.llm.token_cache import ID_TYPE, CompactCache
from crashcast.operators.joins import lookup
from crashcast.operators.ranking import with_position
from crashcast.sources import files
from crashcast.workspace import (
    materialize,
    create_local_dataframe,
    ensure_min_partitions,
)

SEQUENCE_TOKENS = 2048
TEXTS_PER_CALL = 256
CHUNKS_PER_TEXT = 128


class Placement(NamedTuple):
    """Assignment of pieces ``[begin, end)`` of one length to consecutive sequences starting at ``first``.

    Every sequence receives ``each`` pieces and already contains ``filled`` tokens.
    """

    length: int
    begin: int
    end: int
    each: int
    first: int
    filled: int


class OpenSequences:
    """A segment tree of open sequences. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, free_space: int, first_id: int, count: int) -> None:
        """Register ``count`` consecutive sequences starting at ``first_id``, each with ``free_space`` tokens left."""
        if free_space and count:
            self._runs.setdefault(free_space, []).append((first_id, count))
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the run that best fits ``length`` as ``(free_space, first_id, count)``, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        first_id, count = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, first_id, count


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for a histogram of piece lengths.

    A sequence remains the best fit for as long as pieces of the same length fit in it, so a single tree lookup
    can fill a whole run of sequences with the same remaining capacity.
    """
    sequences, n_opened = OpenSequences(capacity), 0
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            run = sequences.take_tightest(length)
            if run is None:
                run = capacity, n_opened, -(-remaining // (capacity // length))
                n_opened += run[2]
            free_space, first_id, n_sequences = run
            per_seq = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_seq)
            yield Placement(
                length,
                placed,
                placed + n_used * per_seq,
                per_seq,
                first_id,
                capacity - free_space,
            )
            sequences.add(free_space - per_seq * length, first_id, n_used)
            sequences.add(free_space, first_id + n_used, n_sequences - n_used)
            placed += n_used * per_seq


def _encode_parts(
    tokenizer: Tokenizer, parts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the parts and return their concatenated token ids and offsets."""
    # Each Spark task has one core, and every extra tokenizer thread would hold its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    batches = batched(parts, TEXTS_PER_CALL)
    ids = [
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), counts_to_offsets(
        list(map(len, ids))
    )


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: list[str]
) -> list[bytes]:
    """Return each chunk's token ids. Chunks are concatenated for encoding, then split again by byte offset."""
    groups: list[list[str]] = []
    for chunk in chunks:
        if (
            groups
            and len(groups[-1]) < CHUNKS_PER_TEXT
            and chunk[0] == " "
            and chunk[1:2].isalnum()
        ):
            groups[-1].append(chunk)
        else:
            groups.append([chunk])
    ids, _ = _encode_parts(tokenizer, list(map("".join, groups)))
    chunk_offsets = flatten_bytes(pa.array(chunks, pa.large_string()))[1]
    return (
        to_binary_array(
            ids, np.searchsorted(counts_to_offsets(token_bytes[ids]), chunk_offsets)
        )
        .to_numpy(False)
        .tolist()
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None unless this is a plain byte-level tokenizer that allows chunking."""
    pretok = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    if (
        not (
            isinstance(pretok, ByteLevel)
            and pretok.use_regex
            and vocabulary.keys() >= set(pretok.alphabet())
        )
        or pretok.add_prefix_space
        or tokenizer.normalizer is not None
        or not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int32
    )


def _encode_texts(
    values: pa.Array,
    tokenizer: Tokenizer,
    token_bytes: np.ndarray | None,
    cache: CompactCache,
) -> tuple[np.ndarray, np.ndarray]:
    if token_bytes is None:
        return _encode_parts(tokenizer, values.to_pylist())
    return cache.encode(values, partial(_encode_chunks, tokenizer, token_bytes))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length`` and the binary-encoded ``ids``.

    ``eos_id`` is appended to every document, and special token strings are encoded as ordinary text. Only documents
    longer than ``capacity`` are split, and only the first piece can be shorter. Null or empty text produces a single
    one-token piece. Null ids and duplicate rows are processed normally, empty input produces empty output, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_buffer(files.read_bytes(spark, tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast = spark.sparkContext.broadcast(
        (tokenizer.to_str().encode(), _bytes_per_token(tokenizer), CompactCache())
    )

    def tokenize_batch(task_tokenizer: Tokenizer, batch: pa.RecordBatch) -> Columns:
        ids, offsets = _encode_texts(
            batch["text"], task_tokenizer, *broadcast.value[1:]
        )
        n_full, remainder = np.divmod(np.diff(offsets), capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_full + 1)
        piece = concat_ranges(np.zeros_like(n_full), n_full + 1)
        lengths = np.where(piece == 0, remainder[row_indices] + 1, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece,
            "start": remainder[row_indices] + 1 + piece * capacity - lengths,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], eos_id), counts_to_offsets(lengths)
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts_per_task(
        ensure_min_partitions(texts(docs)),
        lambda: partial(tokenize_batch, Tokenizer.from_buffer(broadcast.value[0])),
        schema,
    )


def pack(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are sorted by ``order``, and ties
    still get distinct positions. Raises ValueError if a length is null or outside ``[1, capacity]``.
    """
    df = pieces.drop("sequence_id", "offset")
    df = materialize(
        df.select(struct("*").alias("row"), "length", struct(*order).alias("order"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = list(best_fit_decreasing(histogram, capacity))
    placements = create_local_dataframe(
        pieces.sparkSession,
        plan,
        ", ".join(f"`{name}` long" for name in Placement._fields),
    )
    ranked = with_position(df, ["length"], ["order"])
    plan_bytes = len(plan) * BYTES_PER_NARROW_ROW
    joined = lookup(
        ranked, placements, ["length"], table_bytes=plan_bytes, row_key=["position"]
    )
    return joined.filter("position >= begin AND position < `end`").selectExpr(
        "row.*",
        "first + (position - begin) DIV each AS sequence_id",
        "filled + (position - begin) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
