"""Jobs that each apply one operator to a full table, invoked as ``job(spark, tables)``.

``tables`` is a directory containing ``documents.parquet`` (doc_id, text and other columns), ``labels.parquet``
(doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding). Vocabulary files are read from
``tokenizer_dir``, which defaults to the local directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from crashcast.llm import byte_pairs, packing
from crashcast.llm.embedding_dedup import find_near_duplicate_vectors
from crashcast.llm.exact_dedup import exact_duplicates
from crashcast.llm.jaccard_join import jaccard_join
from crashcast.llm.language_model import language_model_scores
from crashcast.llm.licenses import scan_licenses
from crashcast.llm.quality import quality_scores
from crashcast.llm.substring_dedup import remove_repeated_passages
from crashcast.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores

DECISION_THRESHOLD = 0.7
# Holdout splits as (number of folds, held-out fold). Documents are assigned to folds by the CRC-32 of their id.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_MODEL_HOLDOUT = (10, 0)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named input table from Parquet."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary_file(tokenizer_dir: str | None, name: str) -> str:
    return (
        f"{tokenizer_dir}/{name}"
        if tokenizer_dir
        else f"file:{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_training_labels(
    spark: SparkSession, tables: str, column: str, holdout: tuple[int, int]
) -> DataFrame:
    """Load one column of the labels table as ``label``, excluding held-out documents."""
    return (
        read(spark, tables, "labels")
        .filter(~_is_held_out(*holdout))
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, holdout: tuple[int, int], *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(*holdout), "score", predicted, *extra_cols
    )


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on three quarters of the labels."""
    labels = load_training_labels(spark, tables, "quality", QUALITY_HOLDOUT)
    return _select_predictions(
        quality_scores(read(spark, tables, "documents"), labels),
        QUALITY_HOLDOUT,
        "ridge_score",
    )


def encode_and_decode(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the multilingual byte-level BPE, hashing the token ids and decoded text."""
    ranks = byte_pairs.read_ranks(
        spark, _vocabulary_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return byte_pairs.encode(
        read(spark, tables, "documents"), ranks, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def join_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Match and cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read(spark, tables, "documents"))


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    held_out = _is_held_out(*LANGUAGE_MODEL_HOLDOUT)
    scores = language_model_scores(read(spark, tables, "documents"), ~held_out)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def find_near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Match embeddings with a cosine similarity of at least 0.95 and keep the first of each connected component."""
    return find_near_duplicate_vectors(read(spark, tables, "embeddings"))


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """List the licence notices in each document."""
    return scan_licenses(read(spark, tables, "documents"))


def find_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the retained copy and the duplicate group size for each document."""
    duplicates = exact_duplicates(read(spark, tables, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def find_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of at least 50 words that occur in an earlier document, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read(spark, tables, "documents"), single_spaces=True
    )
    return deduped.select(
        "row.doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, _vocabulary_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(checksummed, order=("doc_id", "piece", "ids_crc32"))


def pack_documents(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return sequence_layout(read(spark, tables, "documents"), tokenizer_dir)


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity classifier on two thirds of the labelled documents."""
    return fit_toxicity(
        read(spark, tables, "documents"),
        load_training_labels(spark, tables, "toxic", TOXICITY_HOLDOUT),
    )


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    return _select_predictions(
        toxicity_scores(
            read(spark, tables, "documents"), train_toxicity_model(spark, tables)
        ),
        TOXICITY_HOLDOUT,
    )
