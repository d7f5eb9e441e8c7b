"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from crashcast.schema import ACCIDENT_COLUMNS, MEASURE_COLUMNS


def each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Substitute each value for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(value)) for value in values)


def category(name: str) -> str:
    """Return a SQL expression that converts an accident column to its category string, with nulls as ``'nan'``."""
    if ACCIDENT_COLUMNS[name] == "boolean":
        return f"""CASE WHEN "{name}" THEN 'True' WHEN NOT "{name}" THEN 'False' ELSE 'nan' END"""
    return f"""coalesce("{name}", 'nan')"""


def calendar_feature_exprs(time_col: str) -> dict[str, str]:
    """Return SQL expressions for a timestamp column's calendar features, keyed by feature name."""
    flags = {
        "is_weekend": f"isodow({time_col}) IN (6, 7)",
        "is_night": f"hour({time_col}) < 6 OR hour({time_col}) > 20",
        "is_rush_hour": f"hour({time_col}) BETWEEN 7 AND 9 OR hour({time_col}) BETWEEN 16 AND 18",
        "is_holiday": f"strftime({time_col}, '%m-%d') IN ('01-01', '07-04', '12-25')",
    }
    return {
        "hour": f"hour({time_col})::INT",
        "day": f"(isodow({time_col}) - 1)::INT",
        "month": f"month({time_col})::INT",
        "year": f"year({time_col})::INT",
        "season": f"""CASE WHEN month({time_col}) IN (12, 1, 2) THEN 1 WHEN month({time_col}) IN (3, 4, 5) THEN 2
                           WHEN month({time_col}) IN (6, 7, 8) THEN 3 ELSE 4 END""",
        **{
            name: f"coalesce({condition}, false)::INT"
            for name, condition in flags.items()
        },
    }


def derived_features_sql(accidents_table: str) -> str:
    """Return a query that adds all derived features to an accidents table."""
    return f"""
        SELECT *, temperature * humidity AS temp_humidity, visibility * is_night AS visibility_night,
               wind_speed * precipitation AS wind_precip
        FROM (
            SELECT *, {", ".join(f'{expr} AS "{name}"' for name, expr in calendar_feature_exprs("start_time").items())},
                   date_diff('microsecond', start_time, end_time) / 6e7 AS duration_minutes
            FROM {accidents_table})"""


def is_finite_vector_sql(name: str, dim: int) -> str:
    """Return a SQL predicate that checks whether a list column holds exactly ``dim`` numbers, all finite."""
    return f"len({name}) = {dim} AND len([x FOR x IN {name} IF isfinite(x)]) = {dim}"


ACCIDENT_SELECT_LIST = each('"@"', ACCIDENT_COLUMNS)
NON_MISSING_COUNT = " + ".join(
    (
        f'coalesce(NOT isnan("{name}"), false)::INT'
        if name in MEASURE_COLUMNS
        else f'("{name}" IS NOT NULL)::INT'
    )
    for name in ACCIDENT_COLUMNS
)
VALID_PROBABILITIES_CHECK = (
    "len(@) = 4 AND len([x FOR x IN @ IF x BETWEEN 0 AND 1]) = 4"
)
UNPIVOTED_SCORES = each(
    "SELECT *, '@' AS model, @ AS p FROM model_scores",
    ("network", "trees"),
    " UNION ALL ",
)
VALID_SCORES = f"""
    SELECT *, list_position(p, list_max(p))::INT AS predicted, -ln(greatest(p[severity], 1e-7)) AS loss
    FROM ({UNPIVOTED_SCORES})
    WHERE severity BETWEEN 1 AND 4 AND {each(VALID_PROBABILITIES_CHECK, ["p"])}"""
COMPLETE_READINGS = """
    SELECT DISTINCT * FROM weather_readings
    WHERE weather_timestamp IS NOT NULL AND isfinite(temperature) AND isfinite(humidity) AND isfinite(wind_speed)"""
