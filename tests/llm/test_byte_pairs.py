"""Tests for byte-level BPE, using tiktoken as the reference."""

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode,
    encode,
    merge_bytes,
    read_ranks,
)
from crashcast.workspace import create_local_dataframe
from tests.llm.samples import (
    assert_rows,
    documents,
    generate_tokenizer_fuzz_text,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )


def naive_bpe_encode(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None)
@given(
    st.text("ab", min_size=5, max_size=70),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    assert merge_bytes(piece.encode(), ranks) == naive_bpe_encode(piece.encode(), ranks)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(0)
    rows = [
        *enumerate(generate_tokenizer_fuzz_text(rng) for _ in range(4000)),
        *make_edge_case_rows(),
    ]
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [
        np.array(reference.encode_ordinary(text or ""), "<u4") for _, text in rows
    ]
    expected = [
        (doc_id, len(ids), ids.tobytes(), (text or "").encode())
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert_rows(
        encode(documents(spark, rows), ranks, decode_again=True), ["*"], expected
    )
    assert_rows(
        decode(encode(documents(spark, rows), ranks), ranks),
        ["*"],
        [(row[0], row[3]) for row in expected],
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks):
    assert (
        decode(
            create_local_dataframe(spark, [(1, None)], "doc_id long, ids binary"), ranks
        )
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the table"):
        decode(
            create_local_dataframe(
                spark, [(1, b"\xff" * 4)], "doc_id long, ids binary"
            ),
            ranks,
        ).collect()


def test_rejects_rank_table_with_missing_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        read_ranks(spark, f"{tmp_path}/ranks")


def test_encodes_empty_input_and_null_text(spark, ranks):
    assert encode(documents(spark, []), ranks).isEmpty()
    assert_rows(
        encode(documents(spark, [(1, None)]), ranks, decode_again=True),
        ["*"],
        [(1, 0, b"", b"")],
    )
