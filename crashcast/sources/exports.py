"""Parse raw CSV exports, stored as one row per record: ``file_id``, ``line_no``, ``received_at`` and ``line``.

Records are validated independently, so parsing needs no shuffle and a large file is split across many tasks.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    every,
    inline,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from crashcast.functions.csv_fields import record_fields, typed, without_null_tokens
from crashcast.functions.sql import array, quoted, text, without_codegen
from crashcast.operators.joins import lookup
from crashcast.schema import ACCIDENT_COLUMNS
from crashcast.sources.csv_files import NAME_NOISE
from crashcast.workspace import materialize

LINE_KEY = ("file_id", "line_no")
# When an accident has multiple records, the last in this sort order is the current revision.
REVISION_ORDER = ("received_at", *LINE_KEY)

_REJECTION_COLUMNS = (*LINE_KEY, "reason", "bad_column", "bad_text", "line")
_FIELDS = record_fields("line", len(ACCIDENT_COLUMNS))


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse non-header records into typed columns and tag invalid ones with a rejection reason.

    ``reason`` is null for a valid record, otherwise ``field_count``, ``no_id`` or ``bad_value``. For ``bad_value``,
    ``bad_column`` and ``bad_text`` identify the first invalid field. Only invalid records retain their ``line``.
    """
    columns = list(enumerate(ACCIDENT_COLUMNS.items()))
    cleaned_fields = f"transform({_FIELDS}, field -> {without_null_tokens('field')})"
    fields_df = lines.filter("line_no > 0").selectExpr(
        "*", f"{cleaned_fields} AS texts"
    )
    typed_df = fields_df.selectExpr(
        "*",
        f"{without_codegen('texts IS NULL')} AS malformed",
        *(
            f"{typed(f'get(texts, {pos})', data_type)} AS {quoted(name)}"
            for pos, (name, data_type) in columns
        ),
    )
    cast_failure_cases = " ".join(
        f"WHEN {quoted(name)} IS NULL AND get(texts, {pos}) IS NOT NULL THEN {pos}"
        for pos, (name, data_type) in columns
        if data_type != "string"
    )
    return typed_df.selectExpr(
        "*", f"CASE WHEN id IS NULL THEN NULL {cast_failure_cases} END AS misfit"
    ).selectExpr(
        *REVISION_ORDER,
        *map(quoted, ACCIDENT_COLUMNS),
        """CASE WHEN malformed THEN 'field_count'
                WHEN id IS NULL THEN 'no_id'
                WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason""",
        f"get({array(map(text, ACCIDENT_COLUMNS))}, misfit) AS bad_column",
        "get(texts, misfit) AS bad_text",
        "IF(malformed OR id IS NULL OR misfit IS NOT NULL, line, NULL) AS line",
    )


def split_valid_and_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``validate_records`` into valid typed records and rejected lines."""
    valid_df = validated_df.filter("reason IS NULL").select(
        *REVISION_ORDER, *ACCIDENT_COLUMNS
    )
    return valid_df, validated_df.filter("reason IS NOT NULL").select(
        *_REJECTION_COLUMNS
    )


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the exports once and return the valid typed records and the rejected lines."""
    return split_valid_and_rejected(materialize(validate_records(lines)))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return only the rejected lines, without materializing the valid records."""
    # Use a generator: a plain filter would be pushed down below the parse and repeat it for every field.
    rejection = when(isnotnull("reason"), F.array(struct(*_REJECTION_COLUMNS)))
    return validate_records(lines).select(inline(rejection))


def extract_data_fields(lines: DataFrame) -> DataFrame:
    """Return the raw string fields of well-formed records, excluding lines that match any file's header."""
    headers = materialize(
        lines.filter("line_no = 0")
        .select("line", lit(True).alias("is_header"))
        .distinct()
    )
    header_bytes = headers.agg(F.sum(octet_length("line"))).first()[0] or 0
    flagged_df = lookup(
        lines, headers, ["line"], table_bytes=header_bytes, row_key=LINE_KEY, how="left"
    )
    # The generator blocks predicate pushdown, which would otherwise evaluate the split twice.
    fields_df = flagged_df.filter("is_header IS NULL").selectExpr(
        f"explode(array({_FIELDS})) AS fields"
    )
    field_exprs = (
        f"get(fields, {pos}) AS {quoted(name)}"
        for pos, name in enumerate(ACCIDENT_COLUMNS)
    )
    return fields_df.filter("fields IS NOT NULL").selectExpr(*field_exprs)


def _normalize_column_name(name: Column) -> Column:
    return translate(
        regexp_replace(name, NAME_NOISE, ""),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def parse_header_names(lines: DataFrame) -> DataFrame:
    """Return raw and normalized header names, marking as ``usable`` those non-empty and unique in their file."""
    header_names = (
        lines.filter("line_no = 0")
        .select("file_id", posexplode(split("line", ",")).alias("pos", "raw_name"))
        .withColumn("clean_name", _normalize_column_name(col("raw_name")))
    )
    name_count = count("*").over(Window.partitionBy("file_id", "clean_name"))
    return header_names.withColumn(
        "usable", (col("clean_name") != "") & (name_count == 1)
    )


def normalize_headers(lines: DataFrame, header_names: DataFrame) -> DataFrame:
    """Normalize header lines, leaving data records unchanged.

    Only files whose names from ``parse_header_names`` are all usable are returned.
    """
    valid_files = materialize(
        header_names.groupBy("file_id")
        .agg(every("usable").alias("usable"))
        .filter("usable")
    )
    valid_df = lookup(
        lines,
        valid_files.select("file_id"),
        ["file_id"],
        table_bytes=32 * valid_files.count(),
        row_key=LINE_KEY,
    )
    normalized_names = transform(split("line", ","), _normalize_column_name)
    line = when(col("line_no") == 0, array_join(normalized_names, ",")).otherwise(
        col("line")
    )
    return valid_df.withColumn("line", line)
