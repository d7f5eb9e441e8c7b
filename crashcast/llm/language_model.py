"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from crashcast.llm.batches import Columns, batch_builder, counts_to_offsets
from crashcast.llm.bigram_grid import (
    BOUNDARY,
    FAN_OUT,
    TOKENS_PER_CELL,
    Grid,
    Pairs,
    unpack,
)
from crashcast.llm.corpus import (
    DOCUMENT_KEY,
    adaptive_join,
    rank_to_id,
    id_to_rank,
    checkpoint_and_clean_shuffle,
    text_or_empty,
)
from crashcast.llm.franchise import (
    Franchise,
    PitmanYor,
    get_message_arrays,
    fit_franchise,
)
from crashcast.workspace import ensure_min_partitions

# Additive smoothing constant for the unigram model used for ``base_score``.
BASE_SMOOTHING = 0.1
SUM_COLUMNS = ("n_rows", "n_tokens", "n_known", "base_score", "score")
PARTIAL_SCORE_SCHEMA = "rank long, text_hash long, n_rows long, n_tokens long, n_known long, base_score double, score double"


def _score_cell(
    model: Franchise, cell_stats: pa.Table, packets: pa.Table
) -> list[Columns]:
    """Score the tokens in one cell and return partial sums per document."""
    (pairs,), (context_stats,), (word_stats,) = (
        get_message_arrays(cell_stats, kind) for kind in ("pairs", "contexts", "words")
    )
    pairs, counts = Pairs(*pairs), word_stats[0]
    scores = np.log10(
        model.probabilities(
            pairs,
            np.vstack(get_message_arrays(cell_stats, "tables")),
            context_stats,
            word_stats,
        )
    )
    base_scores = np.log10(
        (counts + BASE_SMOOTHING)
        / (model.n_tokens + BASE_SMOOTHING * (model.n_words + 1))
    )
    pair_keys = pairs.context_of * len(pairs.words) + pairs.word_of
    find_context, find_word, find_pair = (
        pd.Index(keys).get_indexer for keys in (pairs.contexts, pairs.words, pair_keys)
    )

    partial_scores = []
    for ranks, text_hashes, n_tokens, contexts, words in map(unpack, packets["arrays"]):
        word_indices, starts = find_word(words), counts_to_offsets(n_tokens)[:-1]
        token_metrics = {
            "n_rows": (words == BOUNDARY).astype(np.int64),
            "n_known": np.minimum(counts[word_indices], 1),
            "base_score": base_scores[word_indices],
            "score": scores[
                find_pair(find_context(contexts) * len(pairs.words) + word_indices)
            ],
        }
        sums = {
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        }
        partial_scores.append(
            {"rank": ranks, "text_hash": text_hashes, "n_tokens": n_tokens, **sums}
        )
    return partial_scores


def language_model_scores(
    docs: DataFrame,
    train_filter: Column,
    settings: PitmanYor = PitmanYor(),
    *,
    tokens_per_cell: int = TOKENS_PER_CELL,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on all rows where ``train_filter`` is true, and score every row.

    Tokens are the words of the full text, split on ASCII whitespace with A to Z lowercased, followed by an end token.
    Each output row has ``doc_id``, ``n_tokens``, the number of those seen in training (``n_known``), the training
    token count (``train_tokens``), the log10 probability under an additively smoothed unigram model (``base_score``)
    and under the Pitman-Yor model (``score``), and the latter's ``perplexity``. All unseen words map to a single
    out-of-vocabulary token.

    A null or empty text consists of just the end token. Duplicate rows and rows with null ids each count in training
    and each get an output row. With no training data, every token is out of vocabulary and has probability 1. Empty
    input produces empty output, and other columns are used only by ``train_filter``. ``tokens_per_cell`` and
    ``fan_out`` control how the work is partitioned; see ``bigram_grid``.
    """
    texts = ensure_min_partitions(docs).select(
        id_to_rank("doc_id").alias("rank"),
        xxhash64(text_or_empty()).alias("text_hash"),
        coalesce(train_filter, lit(False)).alias("learn"),
        text_or_empty().alias("text"),
    )
    grid = Grid.plan(texts.select("text"), tokens_per_cell, fan_out)
    cells = grid.count_pairs(texts)
    model, cell_stats = fit_franchise(cells, grid.side, settings)

    # A very frequent bigram skews its cell, so salt oversized cells to score them across several tasks.
    n_salts = checkpoint_and_clean_shuffle(
        cells.select(
            "cell", ceil(col("tokens") / (2 * tokens_per_cell)).alias("n_salts")
        )
    )
    cell_stats = cell_stats.union(cells.select("cell", lit("pairs"), "arrays"))
    packets = grid.token_packets(texts.drop("learn")).withColumn(
        "source", spark_partition_id()
    )
    cell_stats = adaptive_join(cell_stats, n_salts, ["cell"], spread_by=["kind"])
    cell_stats = cell_stats.withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    )
    packets = adaptive_join(
        packets, n_salts, ["cell"], spread_by=["source"]
    ).withColumn("salt", pmod("source", "n_salts"))

    build = batch_builder(PARTIAL_SCORE_SCHEMA)
    arrow_schema = build(dict.fromkeys((*DOCUMENT_KEY, *SUM_COLUMNS), [])).schema
    cogrouped = cell_stats.groupBy("cell", "salt").cogroup(
        packets.groupBy("cell", "salt")
    )
    partial_scores = cogrouped.applyInArrow(
        lambda stats, tokens: pa.Table.from_batches(
            map(build, _score_cell(model, stats, tokens)), arrow_schema
        ),
        PARTIAL_SCORE_SCHEMA,
    )
    sums = partial_scores.groupBy(*DOCUMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    return sums.withColumn("repeat", explode(sequence(lit(1), "n_rows"))).select(
        rank_to_id("rank").alias("doc_id"),
        *(expr(f"{name} DIV n_rows").alias(name) for name in ("n_tokens", "n_known")),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        *((col(name) / col("n_rows")).alias(name) for name in ("base_score", "score")),
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )
