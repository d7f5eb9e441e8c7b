"""Jobs that predict severity with saved models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from crashcast.functions.probabilities import (
    blend_probabilities,
    model_contribution,
    is_severity_probability_array,
    prediction_columns,
    is_probability_array,
    per_severity_columns,
    result_columns,
)
from crashcast.models.deployed import load_deployed
from crashcast.models.severity import SeverityModel
from crashcast.operators.features import BASIC, ROBUST, with_request_fields
from crashcast.operators.metrics import ENSEMBLE_MEMBERS, unpivot_by_model
from crashcast.operators.preprocessing import MissingValueStrategy
from crashcast.plans.requests import (
    REQUEST_KEY,
    read_deduplicated_requests,
    quarantine_rejected_requests,
)
from crashcast.schema import REQUEST_FIELDS, SEVERITIES
from crashcast.sources.request_files import (
    FILE_REQUEST_KEY,
    parse_request_files,
    filter_rejects,
    filter_requests,
)
from crashcast.sources.store import save_report, save_table
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize, resolve_output_dir, ensure_min_partitions

__all__ = [
    "score_requests_basic",
    "score_requests_ensemble",
    "score_request_files",
    "request_model_probabilities",
    "score_accident_history",
    "blend_model_scores",
    "format_predictions",
]

# Maps each ensemble member to its field name in the ``model_contributions`` struct.
CONTRIBUTION_KEYS = {"network": "dnn", "trees": "xgboost"}


def build_request_results(
    model: SeverityModel,
    requests: DataFrame,
    key: Sequence[str],
    missing: MissingValueStrategy = "zero",
) -> DataFrame:
    """Return a nested result record for every request that the model accepts."""
    scored = model.predict(model.prepare_requests(requests, key, missing))
    columns = result_columns("probabilities", model.classes)
    if CONTRIBUTION_KEYS.keys() <= set(scored.columns):
        contributions = (
            model_contribution(member, "probabilities").alias(name)
            for member, name in CONTRIBUTION_KEYS.items()
        )
        columns.append(struct(*contributions).alias("model_contributions"))
    return scored.select(*key, *columns)


def _flatten_results(results: DataFrame) -> DataFrame:
    """Flatten nested probabilities and model contributions into top-level columns."""
    columns = {
        f"p{level}": col("all_probabilities")[f"Level {level}"] for level in SEVERITIES
    }
    if "model_contributions" in results.columns:
        for member, name in CONTRIBUTION_KEYS.items():
            columns[f"{member}_contribution"] = col("model_contributions")[name]
    return results.withColumns(columns).drop("all_probabilities", "model_contributions")


def _count_fallbacks(
    model: SeverityModel, requests: DataFrame, key: Sequence[str]
) -> dict:
    """Count missing values and unseen categories per feature across the accepted requests."""
    counts = model.preprocessor.count_fallbacks(
        model.feature_set.accepted_requests(requests), key
    ).collect()
    return {
        "unseen_categories": {
            row.feature: row.n_unseen for row in counts if row.n_unseen
        },
        "absent_features": {
            row.feature: row.n_absent for row in counts if row.n_absent
        },
    }


def score_files(
    model: SeverityModel,
    request_files: DataFrame,
    output: str,
    *,
    fields: Mapping[str, str] = REQUEST_FIELDS,
    missing: MissingValueStrategy = "zero",
    first_only: bool = False,
) -> DataFrame:
    """Score JSON request files and write the nested results to ``predictions`` as JSON.

    Invalid records are written to ``rejected`` and fallback counts to ``warnings``.
    """
    parsed = materialize(
        parse_request_files(ensure_min_partitions(request_files), fields)
    )
    requests = filter_requests(parsed, first_only=first_only)
    save_table(filter_rejects(parsed), f"{output}/rejected")
    n_unparseable = (
        model.feature_set.with_request_time(requests)
        .filter("time_source = 'unreadable'")
        .count()
    )
    warnings = {
        **_count_fallbacks(model, requests, FILE_REQUEST_KEY),
        "unreadable_times": n_unparseable,
    }
    save_report(requests.sparkSession, f"{output}/warnings", warnings)
    return save_table(
        build_request_results(model, requests, FILE_REQUEST_KEY, missing),
        f"{output}/predictions",
        "json",
    )


def score_table(
    model: SeverityModel,
    table: DataFrame,
    key: Sequence[str],
    output: str,
    missing: MissingValueStrategy = "zero",
) -> DataFrame:
    """Score each row of a caller-supplied table as a request and write fallback counts to ``warnings``.

    Only columns whose names match a feature or request field are used. Flags may be booleans or 0/1 values.
    Rows that the model rejects for an unparseable timestamp are quarantined in ``unreadable_time``.
    """
    requests = table.select(
        *key,
        *(
            name
            for name in table.columns
            if name in model.request_fields and name not in key
        ),
    )
    quarantine_rejected_requests(
        with_request_fields(requests), model.feature_set, output
    )
    save_report(
        table.sparkSession, f"{output}/warnings", _count_fallbacks(model, requests, key)
    )
    scored = model.predict(
        model.prepare_requests(ensure_min_partitions(requests), key, missing)
    )
    level, _, confidence, _ = result_columns("probabilities", model.classes)
    class_probabilities = (
        col("probabilities")[i].alias(f"p{label}")
        for i, label in enumerate(model.classes)
    )
    return scored.select(
        *key, level, confidence, *class_probabilities, "n_absent", "n_unseen"
    )


def score_requests_basic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score partial requests with the deployed basic network and write fallback counts to ``warnings``."""
    model = load_deployed(spark, tables, BASIC)
    requests = materialize(read_deduplicated_requests(spark, tables))
    output = resolve_output_dir(spark, output, "basic-scores")
    quarantine_rejected_requests(requests, BASIC, output)
    save_report(
        spark, f"{output}/warnings", _count_fallbacks(model, requests, REQUEST_KEY)
    )
    return _flatten_results(build_request_results(model, requests, REQUEST_KEY))


def score_requests_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    """Score every request with the deployed ensemble and return the full nested result records."""
    return build_request_results(
        load_deployed(spark, tables, ROBUST),
        read_deduplicated_requests(spark, tables),
        REQUEST_KEY,
    )


def score_request_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score every request in the JSON files with the deployed ensemble, and write the results as JSON."""
    model = load_deployed(spark, tables, ROBUST)
    request_files = read_table(spark, tables, "request_files")
    return _flatten_results(
        score_files(
            model, request_files, resolve_output_dir(spark, output, "file-scores")
        )
    )


def request_model_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unblended probabilities from each ensemble member (network and trees) for every request."""
    model = load_deployed(spark, tables, ROBUST)
    scored = model.predict(
        model.prepare_requests(read_deduplicated_requests(spark, tables), REQUEST_KEY)
    )
    return unpivot_by_model(scored, REQUEST_KEY).select(
        "request_id", "model", *per_severity_columns("probabilities")
    )


def score_accident_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score every accident with the deployed ensemble and write to ``predictions``, overwriting any previous run."""
    model = load_deployed(spark, tables, ROBUST)
    scored = model.predict(
        model.prepare_accidents(
            ensure_min_partitions(read_table(spark, tables, "accidents"))
        )
    )
    predictions = scored.select(
        "id",
        *prediction_columns("probabilities"),
        *per_severity_columns("probabilities"),
    )
    return save_table(
        predictions, f"{resolve_output_dir(spark, output, 'history')}/predictions"
    )


def blend_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Blend the logged network and tree probabilities into one prediction, with each model's contribution."""
    valid_scores = read_table(spark, tables, "model_scores").filter(
        is_severity_probability_array("network")
        & is_severity_probability_array("trees")
    )
    return valid_scores.withColumn("blended", blend_probabilities()).select(
        "score_id",
        *per_severity_columns("blended"),
        *prediction_columns("blended"),
        *(
            model_contribution(member, "blended").alias(f"{member}_contribution")
            for member in ENSEMBLE_MEMBERS
        ),
    )


def format_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Format logged probability arrays as result records and write them to ``predictions`` as JSON."""
    records = (
        unpivot_by_model(read_table(spark, tables, "model_scores"), ["score_id"])
        .filter(is_probability_array("probabilities"))
        .select("score_id", "model", *result_columns("probabilities"))
    )
    return save_table(
        records, f"{resolve_output_dir(spark, output, 'formatted')}/predictions", "json"
    )
