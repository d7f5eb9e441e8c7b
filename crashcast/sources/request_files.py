"""Read and parse JSON request files, stored as one row per file: ``file_id`` and ``content``.

A file contains one request object or an array of them. A malformed file is rejected in full, never partially parsed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, min_by, posexplode_outer, struct, when

from crashcast.functions.json_values import (
    is_object,
    member_value,
    members,
    top_level_elements,
)
from crashcast.schema import REQUEST_FIELDS

FILE_REQUEST_KEY = ("file_id", "pos")


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each request file as a single row, using its path as the ``file_id``."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(
        col("_metadata.file_path").alias("file_id"), col("value").alias("content")
    )


def parse_request_files(
    request_files: DataFrame, fields: Mapping[str, str] = REQUEST_FIELDS
) -> DataFrame:
    """Explode each file into one row per top-level element, with ``pos``, ``kind`` and the typed ``fields``.

    ``kind`` is ``request`` for an object and ``not_an_object`` for any other element. To keep every file in
    the output, a file with no elements produces a single row: ``empty_array``, or ``invalid_file`` along
    with its raw ``content``.
    """
    parsed_df = request_files.select(
        "file_id", "content", top_level_elements("content").alias("elements")
    )
    validated_df = parsed_df.select(
        "file_id",
        "elements",
        isnull("elements").alias("invalid"),
        when(isnull("elements"), col("content")).alias("content"),
    )
    exploded_df = validated_df.select(
        "*", posexplode_outer("elements").alias("pos", "element")
    )
    kind = (
        when(col("invalid"), "invalid_file")
        .when(isnull("pos"), "empty_array")
        .when(is_object("element"), "request")
        .otherwise("not_an_object")
    )
    field_columns = (
        member_value("members", name, data_type).alias(name)
        for name, data_type in fields.items()
    )
    return exploded_df.withColumn("members", members("element", fields)).select(
        "file_id", "pos", kind.alias("kind"), "content", *field_columns
    )


def filter_requests(parsed_df: DataFrame, *, first_only: bool = False) -> DataFrame:
    """Return the parsed requests, or only the first request in each file if ``first_only`` is set."""
    requests = parsed_df.filter("kind = 'request'").drop("kind", "content")
    if not first_only:
        return requests
    return (
        requests.groupBy("file_id")
        .agg(min_by(struct("*"), "pos").alias("first"))
        .select("first.*")
    )


def filter_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return invalid files and non-object elements with their rejection reason."""
    rejected_df = parsed_df.filter("kind IN ('invalid_file', 'not_an_object')")
    return rejected_df.select("file_id", "pos", col("kind").alias("reason"), "content")
