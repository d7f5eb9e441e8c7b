"""Jobs that convert partial scoring requests into model features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, when, zeroifnull

from crashcast.functions.literals import lookup_value
from crashcast.models.deployed import load_deployed
from crashcast.operators.deduplication import deduplicate_by_key
from crashcast.operators.dictionaries import (
    CategoryDictionary,
    unpivot_categories,
    column_name,
)
from crashcast.operators.features import BASIC, REQUEST_TIME_FIELDS, ROBUST, FeatureSet
from crashcast.operators.joins import lookup
from crashcast.schema import CATEGORY_COLUMNS, REQUEST_FIELDS
from crashcast.sources.store import save_table
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize, resolve_output_dir

__all__ = [
    "request_time_features",
    "encode_request_categories",
    "prepare_requests_basic",
    "prepare_requests_robust",
    "request_warnings",
]

REQUEST_KEY = ("request_id",)


def read_deduplicated_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Read the requests table and deduplicate repeated deliveries by ``request_id``."""
    return deduplicate_by_key(read_table(spark, tables, "requests"), "request_id")


def quarantine_rejected_requests(
    requests: DataFrame, feature_set: FeatureSet, output: str
) -> None:
    """Write the requests rejected by the feature set to ``unreadable_time``."""
    save_table(feature_set.refused_requests(requests), f"{output}/unreadable_time")


def request_time_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each request's time features from its timestamp string or explicit fields, in basic and robust mode."""
    requests_by_mode = read_deduplicated_requests(spark, tables).withColumn(
        "mode", explode(lit([BASIC.name, ROBUST.name]))
    )
    feature_set = replace(
        ROBUST,
        time_text=f"IF(mode = '{BASIC.name}', {BASIC.time_text}, {ROBUST.time_text})",
    )
    robust_only_columns = (
        when(col("mode") == ROBUST.name, col(name)).alias(name)
        for name in ("is_rush_hour", "season", "is_holiday")
    )
    time_features = feature_set.with_request_time(requests_by_mode)
    return time_features.select(
        "request_id", "mode", "time_source", *REQUEST_TIME_FIELDS, *robust_only_columns
    )


def encode_request_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Encode request categories with dictionaries fitted on accidents.

    Unseen categories fall back to 0 in ``code`` and to the most frequent code in ``frequent_code``.
    """
    columns = [name for name in REQUEST_FIELDS if name in CATEGORY_COLUMNS]
    dictionary = CategoryDictionary.fit(read_table(spark, tables, "accidents"), columns)
    unpivoted = unpivot_categories(
        read_deduplicated_requests(spark, tables), columns, "request_id", keep_null=True
    )
    encoded = lookup(
        unpivoted.filter("category IS NOT NULL").select(
            "request_id", column_name(columns), "category"
        ),
        dictionary.entries,
        ["column_name", "category"],
        table_bytes=sum(
            vocabulary.size_bytes for vocabulary in dictionary.vocabularies.values()
        ),
        row_key=REQUEST_KEY,
        how="left",
    )
    most_frequent_codes = {
        name: vocabulary.commonest_code
        for name, vocabulary in dictionary.vocabularies.items()
    }
    fallback = lookup_value(col("column_name"), most_frequent_codes, "bigint")
    return encoded.select(
        "request_id",
        "column_name",
        "category",
        isnull("code").alias("unseen"),
        zeroifnull("code").alias("code"),
        coalesce("code", fallback).alias("frequent_code"),
    )


def prepare_requests_basic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build feature vectors for the deployed basic model, quarantining requests with an unparseable timestamp."""
    model = load_deployed(spark, tables, BASIC)
    requests = materialize(read_deduplicated_requests(spark, tables))
    prepared = model.prepare_requests(requests, REQUEST_KEY)
    quarantine_rejected_requests(
        requests, BASIC, resolve_output_dir(spark, output, "basic-requests")
    )
    return prepared.select("request_id", "features", "n_absent", "n_unseen")


def prepare_requests_robust(spark: SparkSession, tables: str) -> DataFrame:
    """Build feature vectors for the deployed ensemble, which accepts every request."""
    prepared = load_deployed(spark, tables, ROBUST).prepare_requests(
        read_deduplicated_requests(spark, tables), REQUEST_KEY
    )
    return prepared.select("request_id", "features", "n_absent", "n_unseen")


def request_warnings(spark: SparkSession, tables: str) -> DataFrame:
    """Count fallbacks caused by missing values or unseen categories, per deployed model and feature."""
    requests = materialize(read_deduplicated_requests(spark, tables))

    def count_fallbacks(feature_set: FeatureSet) -> DataFrame:
        accepted = feature_set.accepted_requests(requests)
        counts = load_deployed(spark, tables, feature_set).preprocessor.count_fallbacks(
            accepted, REQUEST_KEY
        )
        return counts.select(lit(feature_set.name).alias("model_name"), "*")

    return (
        count_fallbacks(BASIC)
        .unionByName(count_fallbacks(ROBUST))
        .withColumnRenamed("n_rows", "n_requests")
    )
