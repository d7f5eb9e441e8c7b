"""DuckDB reference queries for the preparation jobs."""

from crashcast.plans.ingest_sql import TYPED_RECORDS
from crashcast.plans.shared_sql import (
    NON_MISSING_COUNT,
    category,
    each,
    derived_features_sql,
)
from crashcast.schema import ACCIDENT_COLUMNS, CATEGORY_COLUMNS, MEASURE_COLUMNS

_RAW_FEATURES = [
    name for name in ACCIDENT_COLUMNS if name in CATEGORY_COLUMNS + MEASURE_COLUMNS
]
_BASIC_TIME_COLUMNS = ["hour", "day", "month", "year", "is_weekend", "is_night"]
_TIME_COLUMNS = [
    *_BASIC_TIME_COLUMNS,
    "is_rush_hour",
    "duration_minutes",
    "season",
    "is_holiday",
]
_INTERACTION_COLUMNS = ["temp_humidity", "visibility_night", "wind_precip"]
_BASIC_FEATURES = [*_RAW_FEATURES, *_BASIC_TIME_COLUMNS, "duration_minutes"]
_ROBUST_FEATURES = [*_RAW_FEATURES, *_TIME_COLUMNS, *_INTERACTION_COLUMNS]


def _impute_means_sql(source: str, columns: list[str]) -> str:
    return f"""
        SELECT id, {each('coalesce("@", avg("@") OVER ()) AS "@"', columns)},
               {each('("@" IS NULL)::INT', columns, " + ")} AS n_missing
        FROM (SELECT id, {each('CASE WHEN isfinite("@") THEN "@" END AS "@"', columns)} FROM {source})"""


def _unpivot_features_sql(source: str, key: str, feature_names: list[str]) -> str:
    """Build SQL that unpivots to one row per record and feature, with categories in ``t`` and finite numbers in ``v``."""
    structs = (
        (
            f"{{pos: {pos}, t: {category(name)}, v: NULL::DOUBLE}}"
            if name in CATEGORY_COLUMNS
            else f'{{pos: {pos}, t: NULL::VARCHAR, v: CASE WHEN isfinite("{name}"::DOUBLE) THEN "{name}"::DOUBLE END}}'
        )
        for pos, name in enumerate(feature_names)
    )
    return f"SELECT {key}, unnest([{', '.join(structs)}], recursive := true) FROM ({derived_features_sql(source)})"


def _training_rows_sql(min_present: int) -> str:
    is_eligible = f"severity BETWEEN 1 AND 4 AND {NON_MISSING_COUNT} >= {min_present}"
    return f"(SELECT *, severity - 1 AS label FROM accidents WHERE {is_eligible})"


def _preprocess_sql(
    fit_source: str, transform_source: str, key: str, feature_names: list[str]
) -> str:
    return f"""
        WITH fitted AS ({_unpivot_features_sql(fit_source, "id", feature_names)}),
        codes AS (
            SELECT DISTINCT pos, t, dense_rank() OVER (PARTITION BY pos ORDER BY t) - 1 AS code
            FROM fitted WHERE t IS NOT NULL),
        filled AS (
            SELECT pos, coalesce(code, v) AS known, coalesce(code, v, avg(v) OVER (PARTITION BY pos)) AS x
            FROM fitted LEFT JOIN codes USING (pos, t)),
        moments AS (
            SELECT pos, avg(known) AS mean, CASE WHEN min(known) < max(known) THEN stddev_pop(x) ELSE 1 END AS sd
            FROM filled GROUP BY pos)
        SELECT {key},
               list(coalesce((CASE WHEN t IS NULL THEN v ELSE coalesce(code, 0) END - mean) / sd, 0) ORDER BY pos)
                   AS features,
               (count(t) - count(code))::INT AS n_unseen
        FROM ({_unpivot_features_sql(transform_source, key, feature_names)}) LEFT JOIN codes USING (pos, t) LEFT JOIN moments USING (pos)
        GROUP BY {key}"""


def _feature_matrix_sql(min_present: int, feature_names: list[str]) -> str:
    training_sql = _training_rows_sql(min_present)
    return f"SELECT id, label, features FROM ({_preprocess_sql(training_sql, training_sql, 'id, label', feature_names)})"


TIME_FEATURES = f"""SELECT id, {each('"@"', _TIME_COLUMNS)} FROM ({derived_features_sql("accidents")})"""

FILLED_INTERACTIONS = _impute_means_sql(
    f"({derived_features_sql('accidents')})", _INTERACTION_COLUMNS
)

FILLED_MEASUREMENTS = _impute_means_sql("accidents", MEASURE_COLUMNS)

_STANDARDIZE_TEMPLATE = """CASE WHEN stddev_pop("@") OVER () > 1e-12
                        THEN ("@" - avg("@") OVER ()) / stddev_pop("@") OVER () ELSE 0 END AS "@" """
SCALED_MEASUREMENTS = f"SELECT id, {each(_STANDARDIZE_TEMPLATE, MEASURE_COLUMNS)} FROM ({FILLED_MEASUREMENTS})"

_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {category(name)} AS category FROM accidents"
    for name in CATEGORY_COLUMNS
)
CATEGORY_DICTIONARIES = f"""
    SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
           count(*) AS n_rows
    FROM ({_CATEGORY_VALUES}) GROUP BY column_name, category"""

_CATEGORY_CODES = ", ".join(
    f'dense_rank() OVER (ORDER BY {category(name)}) - 1 AS "{name}"'
    for name in CATEGORY_COLUMNS
)
ENCODED_CATEGORIES = f"SELECT id, {_CATEGORY_CODES} FROM accidents"

BASIC_FEATURE_MATRIX = _feature_matrix_sql(37, _BASIC_FEATURES)

ROBUST_FEATURE_MATRIX = _feature_matrix_sql(36, _ROBUST_FEATURES)

PREPROCESSED_RECORDS = _preprocess_sql(
    _training_rows_sql(36),
    f"({TYPED_RECORDS})",
    "file_id, line_no, id",
    _ROBUST_FEATURES,
)
