"""Jobs that ingest raw exports and request files into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crashcast.operators.deduplication import keep_latest
from crashcast.sources import exports
from crashcast.sources.csv_files import infer_types, load_cached, null_tokens_as_null
from crashcast.sources.request_files import (
    parse_request_files,
    filter_rejects,
    filter_requests,
)
from crashcast.sources.store import StoredTable, save_report, save_table
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize, resolve_output_dir, ensure_min_partitions

__all__ = [
    "clean_export_headers",
    "ingest_accident_csv",
    "validate_export_lines",
    "infer_export_schema",
    "merge_accident_exports",
    "load_cached_accidents",
    "read_request_files",
]


def clean_headers(lines: DataFrame, output: str) -> DataFrame:
    """Write the exports to ``cleaned`` with normalized headers, and return the raw-to-normalized name mapping.

    Files with an empty or duplicate column name are skipped, and those names are written to ``held_back``.
    """
    header_names = materialize(exports.parse_header_names(lines))
    save_table(exports.normalize_headers(lines, header_names), f"{output}/cleaned")
    save_table(header_names.filter("NOT usable").drop("usable"), f"{output}/held_back")
    return header_names


def parse_and_quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Parse export lines into typed records, writing invalid lines to ``quarantine``."""
    accepted, rejected = exports.parse_exports(ensure_min_partitions(lines))
    save_table(rejected, f"{output}/quarantine")
    return accepted


def merge_exports(table: StoredTable, lines: DataFrame, output: str) -> DataFrame:
    """Upsert the latest exported record for each accident into a stored table, and return the updated table.

    The ``outcome`` column gives each row's status relative to the table's initial state: ``kept``, ``replaced`` or
    ``inserted``. The upsert writes only the changed rows and reads only two columns of the existing rows.
    """
    existing = table.read()
    updates = keep_latest(
        parse_and_quarantine(lines, output), ["id"], exports.REVISION_ORDER
    )
    outcome = when(col("outcome") != "inserted", "replaced").otherwise("inserted")
    upserts = updates.join(existing.select("id", "outcome"), "id", "left").withColumn(
        "outcome", outcome
    )
    return table.put(upserts.select(*existing.columns), "id")


def clean_export_headers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Normalize the column names in CSV export headers so that the training jobs can read the files."""
    return clean_headers(
        read_table(spark, tables, "accident_lines"),
        resolve_output_dir(spark, output, "headers"),
    )


def ingest_accident_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports into the typed ``records`` table, quarantining invalid lines. A rerun overwrites the table."""
    output = resolve_output_dir(spark, output, "ingest")
    records = parse_and_quarantine(read_table(spark, tables, "accident_lines"), output)
    return save_table(records.drop("received_at"), f"{output}/records")


def validate_export_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each invalid export line to ``quarantine`` with its rejection reason."""
    lines = ensure_min_partitions(read_table(spark, tables, "accident_lines"))
    return save_table(
        exports.get_rejected_lines(lines),
        f"{resolve_output_dir(spark, output, 'validation')}/quarantine",
    )


def infer_export_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each export column's type from all its values, and report the number of values matching each type."""
    return infer_types(
        exports.extract_data_fields(
            ensure_min_partitions(read_table(spark, tables, "accident_lines"))
        )
    )


def merge_accident_exports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the exports into the stored ``accidents`` table, seeding it from the source table on the first run."""
    output = resolve_output_dir(spark, output, "merge")
    table = StoredTable(spark, f"{output}/accidents")
    if not table.exists():
        table.replace(
            read_table(spark, tables, "accidents").withColumn("outcome", lit("kept"))
        )
    return merge_exports(table, read_table(spark, tables, "accident_lines"), output)


def load_cached_accidents(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load accidents from the CSV cache in ``copy``, creating it if missing, and convert null tokens to nulls."""
    output = resolve_output_dir(spark, output, "cache")
    read_source = partial(read_table, spark, tables, "accidents")
    load_cached(spark, f"{output}/copy", read_source)
    accidents, origin = load_cached(spark, f"{output}/copy", read_source)
    save_report(
        spark,
        f"{output}/loaded",
        {"rows": accidents.count(), "columns": len(accidents.columns)},
    )
    return null_tokens_as_null(accidents).withColumn("origin", lit(origin))


def read_request_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse JSON request files into typed rows, writing invalid files and elements to ``rejected``."""
    parsed = materialize(
        parse_request_files(
            ensure_min_partitions(read_table(spark, tables, "request_files"))
        )
    )
    save_table(
        filter_rejects(parsed),
        f"{resolve_output_dir(spark, output, 'request-files')}/rejected",
    )
    return filter_requests(parsed)
