"""Byte-level BPE: encode text using a merge rank table, and decode token ids to bytes.

Encoding repeatedly merges the lowest-ranked adjacent pair (leftmost on ties) until no pair is in the table. A segment
tree over byte positions keeps that pair at its root, so encoding an n-byte piece takes O(n log n) in the worst case.
Token ids are stored as binary values of little-endian uint32, the format that training data loaders read.
"""

import base64
import struct
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from crashcast.llm.batches import Columns, to_binary_array, flatten_bytes, map_texts
from crashcast.llm.corpus import texts
from crashcast.llm.token_cache import ID_TYPE, encode_by_chunks, new_cache
from crashcast.sources import files
from crashcast.workspace import ensure_min_partitions

# Pre-tokenization pattern: contractions; letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel greater than every valid rank. It also bounds the size of the broadcast table.
NO_RANK = 1 << 21


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    lines = map(bytes.split, files.read_bytes(spark, path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= NO_RANK
    ):
        raise ValueError(
            f"{path} must rank each of the 256 bytes, and all its ranks must be below {NO_RANK}"
        )
    return ranks


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids. A piece that is already a token is not split."""
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    n_leaves = 1 << (n - 1).bit_length()
    # Tokens are indexed by start position. Each leaf stores rank * n_leaves + position for the pair starting there.
    next_pos = list(range(1, n + 1))
    prev_pos = list(range(-1, n))
    sentinel = NO_RANK * n_leaves
    tree = [sentinel] * (2 * n_leaves)
    tree[n_leaves : n_leaves + n - 1] = [
        get_rank(piece[i : i + 2], NO_RANK) * n_leaves + i for i in range(n - 1)
    ]
    for node in range(n_leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(position: int, rank: int) -> None:
        node = n_leaves + position
        min_value = rank * n_leaves + position
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    while tree[1] < sentinel:
        pos = tree[1] % n_leaves
        left_pos = prev_pos[pos]
        removed_pos = next_pos[pos]
        right_pos = next_pos[pos] = next_pos[removed_pos]
        prev_pos[right_pos] = pos
        update(removed_pos, NO_RANK)
        update(
            pos,
            (
                get_rank(piece[pos : next_pos[right_pos]], NO_RANK)
                if right_pos < n
                else NO_RANK
            ),
        )
        if left_pos >= 0:
            update(left_pos, get_rank(piece[left_pos:right_pos], NO_RANK))

    ids, pos = [], 0
    while pos < n:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


def _encode_chunks(
    chunks: list[str], ranks: Mapping[bytes, int], cache: Mapping[bytes, bytes]
) -> list[bytes]:
    """Return each chunk's packed token ids. ``cache`` holds pieces previously encoded as standalone chunks."""

    def encode_piece(piece: bytes) -> bytes:
        ids = merge_bytes(piece, ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    split = regex.compile(SPLIT_PATTERN).findall
    return [
        b"".join(
            [cache.get(p) or encode_piece(p) for p in map(str.encode, split(chunk))]
        )
        for chunk in chunks
    ]


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )


def _decode(ids: np.ndarray, offsets: np.ndarray, vocab: pa.Array) -> pa.Array:
    if ids.max(initial=0) >= len(vocab) or (tokens := vocab.take(ids)).null_count:
        raise ValueError("An id is not in the table of ranks")
    data, byte_offsets = flatten_bytes(tokens)
    return to_binary_array(data, byte_offsets[offsets])


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], *, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``. ``decode_again`` adds round-trip ``decoded`` bytes.

    There are no special tokens. Null or empty text yields no tokens, and long text is not truncated. Null document
    ids and duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    vocab = _tokens_by_id(ranks) if decode_again else None
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), vocab, new_cache())
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        table, id_to_token, cache = broadcast_state.value
        ids, offsets = encode_by_chunks(
            batch["text"],
            lambda misses: _encode_chunks(misses, table, cache["ids"]),
            cache,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
            "decoded": _decode(ids, offsets, id_to_token) if decode_again else None,
        }

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return map_texts(ensure_min_partitions(texts(docs)), encode_batch, schema)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes. Null ``ids`` decode to empty bytes.

    Fails if a token id is not in the rank table.
    """
    vocab = encoded.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_bytes(packed_ids.fill_null(b""))
        return _decode(
            ids.view(ID_TYPE), offsets // ID_TYPE.itemsize, vocab.value
        ).cast(pa.binary())

    return encoded.select(
        "doc_id", arrow_udf(decode_batch, "binary")("ids").alias("decoded")
    )
