"""Brute-force DuckDB reference query for the exact nearest-neighbour search."""

from crashcast.plans.preparation_sql import SCALED_MEASUREMENTS
from crashcast.plans.shared_sql import each
from crashcast.schema import MEASURE_COLUMNS

CLASS_NEIGHBOURS = f"""
    WITH labelled AS (
        SELECT scaled.*, severity, count(*) OVER (PARTITION BY severity) AS n
        FROM ({SCALED_MEASUREMENTS}) AS scaled JOIN accidents USING (id) WHERE severity BETWEEN 1 AND 4),
    minority AS (SELECT * FROM labelled QUALIFY n < max(n) OVER ())
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY separation, neighbour_id)::INT AS rank,
           severity, neighbour_id, separation
    FROM (
        SELECT a.id, a.severity, b.id AS neighbour_id,
               sqrt({each('pow(a."@" - b."@", 2)', MEASURE_COLUMNS, " + ")}) AS separation
        FROM minority AS a JOIN minority AS b ON a.severity = b.severity AND a.id <> b.id)
    QUALIFY rank <= 5"""
