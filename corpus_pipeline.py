"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result is written to
Parquet and read back, so losing an executor does not recompute earlier stages. All stages except the last preserve
their input columns. See the operator each stage calls for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from crashcast.llm.batches import trigger_executor_gc
from crashcast.llm.exact_dedup import drop_exact_duplicates
from crashcast.llm.jaccard_join import drop_near_duplicates
from crashcast.llm.queries import (
    DECISION_THRESHOLD,
    read,
    sequence_layout,
    train_toxicity_model,
)
from crashcast.llm.substring_dedup import remove_repeated_passages
from crashcast.llm.toxicity import drop_toxic
from crashcast.sources.store import save_table
from crashcast.workspace import resolve_output_dir


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents, using a classifier trained on the labelled documents in the input tables."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), DECISION_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of similar texts, that with the smallest id."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``. Other rows are unchanged."""
    trigger_executor_gc(spark)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("n_removed") > 0, updated_row).otherwise(col("row"))
    return (
        remove_repeated_passages(docs).select(output_row.alias("row")).select("row.*")
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each chunk of the tokenized documents a position in a 2,048-token sequence."""
    trigger_executor_gc(spark)
    return sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table, saving each result under its stage name in ``output``."""
    output = resolve_output_dir(spark, output, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
