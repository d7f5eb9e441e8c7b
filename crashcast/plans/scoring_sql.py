"""DuckDB reference queries for the jobs that blend and format logged probabilities."""

from crashcast.functions.probabilities import SEVERITY_DESCRIPTIONS
from crashcast.plans.shared_sql import VALID_PROBABILITIES_CHECK, UNPIVOTED_SCORES, each

BLENDED_SCORES = f"""
    SELECT score_id, {each("p[@] AS p@", range(1, 5))},
           list_position(p, list_max(p))::INT AS severity_level, list_max(p) AS confidence,
           network[severity_level] AS network_contribution, trees[severity_level] AS trees_contribution
    FROM (
        SELECT *, [0.6::DOUBLE * network[k] + 0.4::DOUBLE * trees[k] FOR k IN range(1, 5)] AS p
        FROM model_scores WHERE {each(VALID_PROBABILITIES_CHECK, ("network", "trees"), " AND ")})"""

PREDICTION_RECORDS = f"""
    SELECT score_id, model, list_position(p, list_max(p))::INT AS severity_level,
           coalesce([{each("'@'", SEVERITY_DESCRIPTIONS.values())}][severity_level], 'Unknown') AS severity_description,
           list_max(p) AS confidence, map(['Level ' || k FOR k IN range(1, len(p) + 1)], p) AS all_probabilities
    FROM ({UNPIVOTED_SCORES}) WHERE len(p) > 0 AND len([x FOR x IN p IF x BETWEEN 0 AND 1]) = len(p)"""
