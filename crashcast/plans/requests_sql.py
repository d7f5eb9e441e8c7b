"""DuckDB reference queries for the request jobs."""

from crashcast.plans.preparation_sql import CATEGORY_DICTIONARIES
from crashcast.plans.shared_sql import calendar_feature_exprs, each

_REQUEST_TIME_FIELDS = ("hour", "day", "month", "year", "is_weekend", "is_night")
_DERIVED_TIME_FIELDS = ("is_rush_hour", "season", "is_holiday")
_MEASURES = (
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "precipitation",
    "duration_minutes",
)
_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})"
    r"(?:[ T]([01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?$"
)
_CALENDAR_EXPRS = calendar_feature_exprs("moment")
_RESOLVED_TIME_EXPRS = ", ".join(
    f'CASE WHEN moment IS NULL THEN "{name}" ELSE {_CALENDAR_EXPRS[name]} END AS "{name}"'
    for name in _REQUEST_TIME_FIELDS
)
_DERIVED_TIME_EXPRS = ", ".join(
    f"CASE WHEN moment IS NOT NULL AND mode = 'robust' THEN {_CALENDAR_EXPRS[name]} END AS {name}"
    for name in _DERIVED_TIME_FIELDS
)
_REQUESTS_WITH_TIME_FEATURES = f"""
    WITH texts AS (
        SELECT DISTINCT *, 'basic' AS mode, trim("datetime", ' ') AS t FROM requests
        UNION ALL
        SELECT DISTINCT *, 'robust', CASE WHEN "hour" IS NULL THEN trim("timestamp", ' ') END FROM requests),
    dated AS (SELECT *, try_strptime(regexp_extract(t, '{_TIMESTAMP_PATTERN}', 1), ['%Y-%m-%d', '%m/%d/%Y']) AS d FROM texts),
    parsed AS (
        SELECT *, CASE WHEN year(d) > 0 THEN d + to_hours(('0' || regexp_extract(t, '{_TIMESTAMP_PATTERN}', 2))::INT) END AS moment
        FROM dated)
    SELECT * REPLACE ({_RESOLVED_TIME_EXPRS}), {_DERIVED_TIME_EXPRS},
           CASE WHEN moment IS NOT NULL THEN 'text' WHEN t IS NULL THEN 'given' ELSE 'unreadable' END AS time_source
    FROM parsed"""

REQUEST_CATEGORY_MAP = f"""MAP {{{each("'@': @", ("city", "state", "weather_condition", "side"))},
                         'roundabout': CASE WHEN roundabout THEN 'True' WHEN NOT roundabout THEN 'False' END}}"""
_REQUEST_NUMERIC_MAP = f"""MAP {{{each(''' '@': "@"::DOUBLE''', (*_MEASURES, *_REQUEST_TIME_FIELDS, *_DERIVED_TIME_FIELDS))},
                            'temp_humidity': temperature * humidity, 'visibility_night': visibility * is_night,
                            'wind_precip': wind_speed * precipitation}}"""
MODEL_FEATURES = """
    SELECT model_name, (generate_subscripts(features, 1) - 1)::INT AS pos, unnest(features) AS f FROM saved_models"""
_REQUEST_FEATURE_VALUES = f"""
    SELECT model_name, request_id, pos,
           CASE WHEN f.categories IS NULL THEN isfinite(v) IS NOT true ELSE t IS NULL END AS absent,
           t IS NOT NULL AND NOT list_contains(f.categories, t) AS unseen,
           (coalesce(list_position(f.categories, t) - 1, CASE WHEN isfinite(v) THEN v END, 0) - f.mean) / f.scale AS x
    FROM (
        SELECT model_name, request_id, pos, f, {REQUEST_CATEGORY_MAP}[f.name] AS t, {_REQUEST_NUMERIC_MAP}[f.name] AS v
        FROM ({_REQUESTS_WITH_TIME_FEATURES}) JOIN ({MODEL_FEATURES}) ON mode = model_name
        WHERE mode = 'robust' OR time_source <> 'unreadable')"""
_REQUEST_INPUTS = f"""
    SELECT request_id, list(x ORDER BY pos) AS features,
           count(*) FILTER (absent)::INT AS n_absent, count(*) FILTER (unseen)::INT AS n_unseen
    FROM ({_REQUEST_FEATURE_VALUES}) WHERE model_name = '@' GROUP BY request_id"""

REQUEST_TIME_FEATURES = f"""
    SELECT request_id, mode, time_source, {each('"@"', _REQUEST_TIME_FIELDS + _DERIVED_TIME_FIELDS)} FROM ({_REQUESTS_WITH_TIME_FEATURES})"""

ENCODED_REQUEST_CATEGORIES = f"""
    WITH dictionary AS ({CATEGORY_DICTIONARIES}),
    commonest AS (SELECT column_name, first(code ORDER BY n_rows DESC, code) AS usual FROM dictionary GROUP BY ALL),
    given AS (
        SELECT DISTINCT request_id, entry.key AS column_name, entry.value AS category
        FROM (SELECT request_id, unnest(map_entries({REQUEST_CATEGORY_MAP})) AS entry FROM requests)
        WHERE entry.value IS NOT NULL)
    SELECT request_id, column_name, category, dictionary.code IS NULL AS unseen,
           coalesce(dictionary.code, 0) AS code, coalesce(dictionary.code, usual, 0) AS frequent_code
    FROM given LEFT JOIN dictionary USING (column_name, category) LEFT JOIN commonest USING (column_name)"""

BASIC_REQUEST_INPUTS = each(_REQUEST_INPUTS, ["basic"])

ROBUST_REQUEST_INPUTS = each(_REQUEST_INPUTS, ["robust"])

FALLBACK_COUNTS = f"""
    SELECT model_name, pos, f.name AS feature, count(request_id) AS n_requests,
           count(*) FILTER (absent) AS n_absent, count(*) FILTER (unseen) AS n_unseen
    FROM ({MODEL_FEATURES}) LEFT JOIN ({_REQUEST_FEATURE_VALUES}) USING (model_name, pos)
    WHERE model_name IN ('basic', 'robust') GROUP BY ALL"""
