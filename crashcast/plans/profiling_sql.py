"""DuckDB reference queries for the profiling jobs."""

from crashcast.plans.shared_sql import NON_MISSING_COUNT, each, derived_features_sql
from crashcast.schema import ACCIDENT_COLUMNS, MEASURE_COLUMNS

_NAN_TO_NULL = each('CASE WHEN NOT isnan("@") THEN "@" END AS "@"', MEASURE_COLUMNS)

ROW_PROFILE = each(
    f"""SELECT CASE @ WHEN 37 THEN 'basic' ELSE 'robust' END AS rule, @ AS min_present,
               count(*) AS n_rows, 46 AS n_columns, count(*) FILTER (n < @) AS n_sparse,
               count(*) FILTER (n >= @ AND labelled IS NOT true) AS n_unlabelled,
               count(*) FILTER (n >= @ AND labelled) AS n_kept
        FROM (SELECT {NON_MISSING_COUNT} AS n, severity BETWEEN 1 AND 4 AS labelled FROM accidents)""",
    (37, 36),
    " UNION ALL ",
)

COLUMN_PROFILE = (
    f"WITH cleaned AS (SELECT * REPLACE ({_NAN_TO_NULL}) FROM accidents) "
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {pos} AS pos,
               CASE WHEN '{name}' = 'severity' THEN 'target'
                    WHEN '{name}' IN ('id', 'description') OR '{data_type}' = 'timestamp_ntz' THEN 'dropped'
                    WHEN '{data_type}' = 'double' THEN 'measure' ELSE 'category' END AS role,
               count(*) - count("{name}") AS n_missing, count(DISTINCT "{name}") AS n_distinct
        FROM cleaned"""
        for pos, (name, data_type) in enumerate(ACCIDENT_COLUMNS.items())
    )
)

WELL_FILLED_ACCIDENTS = f"""
    SELECT * REPLACE ({_NAN_TO_NULL}), n_present >= 37 AS meets_basic
    FROM (SELECT *, {NON_MISSING_COUNT} AS n_present FROM accidents) WHERE n_present >= 36"""

CLASS_BALANCE = """
    WITH labelled AS (SELECT severity - 1 AS label FROM accidents WHERE severity BETWEEN 1 AND 4),
    labels AS (
        SELECT unnest(range(max(label) + 1))::INT AS label, count(*) AS n, count(DISTINCT label)::INT AS n_classes
        FROM labelled)
    SELECT labels.label, count(labelled.label) AS n_rows, n_rows / n AS share, n_classes,
           n / nullif(n_classes * n_rows, 0) AS weight
    FROM labels LEFT JOIN labelled ON labels.label = labelled.label GROUP BY labels.label, n, n_classes"""

TRAINING_TARGETS = """
    SELECT id, label, [(i = label)::INT FOR i IN range(width)] AS one_hot, weight
    FROM (
        SELECT id, severity - 1 AS label, max(severity) OVER () AS width,
               count(*) OVER () / (count(DISTINCT severity) OVER () * count(*) OVER (PARTITION BY severity)) AS weight
        FROM accidents WHERE severity BETWEEN 1 AND 4)"""

SEVERITY_BY_SEASON_AND_RUSH_HOUR = f"""
    SELECT season, is_rush_hour, severity, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY season, is_rush_hour) AS share
    FROM ({derived_features_sql("accidents")}) WHERE severity BETWEEN 1 AND 4 AND {NON_MISSING_COUNT} >= 36
    GROUP BY season, is_rush_hour, severity"""
