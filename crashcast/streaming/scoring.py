"""Streaming jobs that score incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from crashcast.functions.probabilities import prediction_columns, per_severity_columns
from crashcast.models.deployed import load_deployed
from crashcast.models.severity import SeverityModel
from crashcast.operators.deduplication import deduplicate_by_key
from crashcast.operators.features import ROBUST
from crashcast.plans.requests import REQUEST_KEY
from crashcast.plans.scoring import build_request_results
from crashcast.sources.request_files import (
    FILE_REQUEST_KEY,
    parse_request_files,
    filter_rejects,
    filter_requests,
)
from crashcast.sources.store import StoredTable
from crashcast.sources.tables import stream_table
from crashcast.streaming.runner import start
from crashcast.workspace import cached, resolve_output_dir, ensure_min_partitions

__all__ = ["stream_score_requests", "stream_score_request_files"]

_PREDICTION_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, severity_level int, confidence double, "
    "p1 double, p2 double, p3 double, p4 double"
)
_STATUS_SCHEMA = "file_id bigint, status string, n_requests bigint, n_skipped bigint, highest_level int, mean_confidence double"


def start_request_scoring(
    requests: DataFrame,
    model: SeverityModel,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append exactly one prediction per request to the Parquet table ``predictions``."""
    scored_df = model.predict(
        model.prepare_requests(deduplicate_by_key(requests, "request_id"), REQUEST_KEY)
    )
    predictions = scored_df.select(
        "request_id",
        "received_at",
        *prediction_columns("probabilities"),
        *per_severity_columns("probabilities"),
    )
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{output}/predictions"
    )
    return start(requests.sparkSession, writer, output, trigger_interval)


def _aggregate_file_statuses(parsed_df: DataFrame, predictions: DataFrame) -> DataFrame:
    combined_df = parsed_df.select("file_id", "kind").unionByName(
        predictions.select("file_id", "severity_level", "confidence"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("file_id").agg(
        expr("IF(any(kind = 'invalid_file'), 'invalid', 'scored') AS status"),
        count("severity_level").alias("n_requests"),
        count_if(col("kind") == "not_an_object").alias("n_skipped"),
        F.max("severity_level").alias("highest_level"),
        avg("confidence").alias("mean_confidence"),
    )


def start_file_scoring(
    request_files: DataFrame,
    model: SeverityModel,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score request files and append to the ``predictions`` (JSON), ``rejected`` and per-file ``statuses`` tables."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with (
            cached(parse_request_files(ensure_min_partitions(batch_df))) as parsed_df,
            cached(
                build_request_results(
                    model, filter_requests(parsed_df), FILE_REQUEST_KEY
                )
            ) as predictions,
        ):
            StoredTable(spark, f"{output}/predictions", "json").append(
                predictions, batch_id
            )
            StoredTable(spark, f"{output}/rejected").append(
                filter_rejects(parsed_df), batch_id
            )
            StoredTable(spark, f"{output}/statuses").append(
                _aggregate_file_statuses(parsed_df, predictions), batch_id
            )

    return start(
        request_files.sparkSession,
        request_files.writeStream.foreachBatch(score_batch),
        output,
        trigger_interval,
    )


def stream_score_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score incoming requests with the deployed ensemble, dropping duplicates no matter how late they arrive."""
    model = load_deployed(spark, tables, ROBUST)
    output = resolve_output_dir(spark, output, "request-stream")
    start_request_scoring(
        stream_table(spark, tables, "requests"), model, output
    ).awaitTermination()
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{output}/predictions")


def stream_score_request_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score incoming JSON request files with the deployed ensemble and return one status row per file."""
    model = load_deployed(spark, tables, ROBUST)
    output = resolve_output_dir(spark, output, "file-stream")
    start_file_scoring(
        stream_table(spark, tables, "request_files"), model, output
    ).awaitTermination()
    return StoredTable(spark, f"{output}/statuses").read(_STATUS_SCHEMA)
