"""Monitor deployed models for prediction quality and unseen categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, size
from pyspark.sql.streaming import StreamingQuery

from crashcast.functions.probabilities import argmax_level
from crashcast.models.deployed import load_deployed
from crashcast.operators.deduplication import deduplicate_by_key
from crashcast.operators.dictionaries import CategoryDictionary
from crashcast.operators.features import BASIC
from crashcast.operators.metrics import get_valid_scores
from crashcast.plans.requests import REQUEST_KEY
from crashcast.sources.store import StoredTable
from crashcast.sources.tables import stream_table
from crashcast.streaming.runner import start
from crashcast.workspace import resolve_output_dir

__all__ = ["stream_confusion_counts", "stream_unseen_categories"]

_CONFUSION_SCHEMA = (
    "model string, month_start date, severity int, predicted int, n_rows bigint"
)
_UNSEEN_SCHEMA = "feature string, category string, n_requests bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def start_confusion_counts(
    scores: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly confusion matrices in the ``counts`` table.

    State is only 32 counters per month, so no watermark is needed and late rows are never dropped.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        StoredTable(batch_df.sparkSession, f"{output}/counts").replace(batch_df)

    month = expr("trunc(date(scored_at), 'month') AS month_start")
    counts = (
        get_valid_scores(scores, "scored_at")
        .groupBy(
            "model", month, "severity", argmax_level("probabilities").alias("predicted")
        )
        .agg(count("*").alias("n_rows"))
    )
    return start(
        scores.sparkSession,
        counts.writeStream.outputMode("complete").foreachBatch(write_batch),
        output,
        trigger_interval,
    )


def unseen_categories(spark: SparkSession, output: str) -> StoredTable:
    """Return the unseen categories table. Counts are cumulative, so merging keeps the maximum."""

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("feature", "category").agg(
            F.max("n_requests").alias("n_requests"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return StoredTable(spark, f"{output}/unseen", merge=merge_counts)


def start_unseen_categories(
    requests: DataFrame,
    dictionary: CategoryDictionary,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count requests per category missing from the dictionary. State is kept only for those requests."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_categories(batch_df.sparkSession, output).append(batch_df, batch_id)

    flagged_df = dictionary.with_unseen(requests, REQUEST_KEY).select(
        "request_id", "received_at", "unseen"
    )
    counts = (
        deduplicate_by_key(flagged_df.filter(size("unseen") > 0), "request_id")
        .select("received_at", inline("unseen"))
        .groupBy("feature", "category")
        .agg(
            count("*").alias("n_requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return start(
        requests.sparkSession,
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        trigger_interval,
    )


def stream_confusion_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming labelled predictions into monthly confusion counts for each logged model."""
    output = resolve_output_dir(spark, output, "confusion-stream")
    start_confusion_counts(
        stream_table(spark, tables, "model_scores"), output
    ).awaitTermination()
    return StoredTable(spark, f"{output}/counts").read(_CONFUSION_SCHEMA)


def stream_unseen_categories(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track categories in incoming requests that are unknown to the deployed basic model, as a retraining signal."""
    dictionary = load_deployed(spark, tables, BASIC).preprocessor.dictionary
    output = resolve_output_dir(spark, output, "unseen-stream")
    start_unseen_categories(
        stream_table(spark, tables, "requests"), dictionary, output
    ).awaitTermination()
    return unseen_categories(spark, output).read(_UNSEEN_SCHEMA)
