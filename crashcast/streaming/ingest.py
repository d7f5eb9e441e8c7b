"""Streaming ingestion of CSV exports into a typed accidents table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashcast.operators.deduplication import keep_latest
from crashcast.schema import ACCIDENT_COLUMNS, TABLES, to_ddl
from crashcast.sources import exports
from crashcast.sources.store import StoredTable
from crashcast.sources.tables import stream_table
from crashcast.streaming.runner import start
from crashcast.workspace import cached, resolve_output_dir, ensure_min_partitions

__all__ = ["stream_ingest_exports"]

_RECORD_SCHEMA = to_ddl(
    {name: TABLES["accident_lines"][name] for name in exports.REVISION_ORDER}
    | ACCIDENT_COLUMNS
)


def get_accidents_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the accidents table, deduplicated by ID using revision order rather than processing order."""
    deduplicate = partial(keep_latest, key=["id"], order=exports.REVISION_ORDER)
    return StoredTable(spark, f"{output}/accidents", merge=deduplicate)


def start_export_ingest(
    lines: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert valid records into ``accidents`` and append rejected lines to ``quarantine``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            exports.validate_records(ensure_min_partitions(batch_df))
        ) as validated_df:
            valid_df, rejected_df = exports.split_valid_and_rejected(validated_df)
            StoredTable(batch_df.sparkSession, f"{output}/quarantine").append(
                rejected_df, batch_id
            )
            get_accidents_table(batch_df.sparkSession, output).append(
                valid_df, batch_id
            )

    return start(
        lines.sparkSession,
        lines.writeStream.foreachBatch(ingest_batch),
        output,
        trigger_interval,
    )


def stream_ingest_exports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming export lines and return the latest valid record for each accident."""
    output = resolve_output_dir(spark, output, "export-stream")
    start_export_ingest(
        stream_table(spark, tables, "accident_lines"), output
    ).awaitTermination()
    return (
        get_accidents_table(spark, output)
        .read(_RECORD_SCHEMA)
        .select(*ACCIDENT_COLUMNS, *exports.LINE_KEY)
    )
