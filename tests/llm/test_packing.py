"""Tests for document chunking and sequence packing."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashcast.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from crashcast.workspace import create_local_dataframe
from tests.llm.samples import (
    assert_rows,
    documents,
    sort_rows,
    generate_tokenizer_fuzz_text,
    make_edge_case_rows,
    generate_text,
)


def vocabulary(name="byte_bpe_50k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def naive_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@pytest.mark.parametrize("capacity", [1, 7, 64, 2048])
def test_packing_plan_matches_naive_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    lengths = [int(capacity * rng.random() ** 2) + 1 for _ in range(900)]
    loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for chunk_index in range(step.end - step.begin):
            assert (
                loads[step.first + chunk_index // step.each]
                == step.filled + chunk_index % step.each * step.length
            )
            loads[step.first + chunk_index // step.each] += step.length
    assert sorted(loads.values()) == naive_bin_loads(lengths, capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_cover_all_token_ids_with_partial_chunk_first(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    rows = [
        *enumerate(generate_tokenizer_fuzz_text(rng) for _ in range(4000)),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 16 or 16, len(ids), 16)]
        chunks = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected += [
            (doc_id, index, start, len(chunk), chunk.tobytes())
            for index, (start, chunk) in chunks
        ]
    assert_rows(
        tokenize_and_split(documents(spark, rows), vocabulary(name), capacity=16),
        ["*"],
        expected,
    )


def test_packs_each_chunk_exactly_once_without_gaps(spark, at_scale):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [generate_text(rng, rng.randrange(90)) for _ in range(200)]
            + ["a hot copy"] * 100
        ),
        *make_edge_case_rows(),
    ]
    chunks_df = tokenize_and_split(documents(spark, rows), vocabulary(), capacity=256)
    packed_df = pack(
        chunks_df.selectExpr("*", "'kept' AS position", "-1 AS offset"), capacity=256
    )
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = {}
    for chunk in packed_rows:
        assert (
            4 * chunk.offset == len(sequences.setdefault(chunk.sequence_id, b""))
            and chunk.position == "kept"
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert sort_rows(chunk[:5] for chunk in packed_rows) == sort_rows(
        chunks_df.collect()
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == naive_bin_loads(
        [c.length for c in packed_rows], 256
    )
    assert_rows(
        assemble_sequences(packed_df), ["sequence_id", "ids"], sequences.items()
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        pack(
            create_local_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )


def test_empty_input_returns_empty_result(spark):
    assert pack(tokenize_and_split(documents(spark, []), vocabulary())).isEmpty()
