"""DuckDB reference query for the feature importances of the deployed tree models."""

from crashcast.plans.requests_sql import MODEL_FEATURES

SAVED_TREE_IMPORTANCE = f"""
    WITH splits AS (
        SELECT model_name, node.feature AS pos, node.gain AS gain
        FROM (SELECT model_name, unnest(flatten([tree.nodes FOR tree IN trees])) AS node FROM saved_models)
        WHERE node.leaf IS NULL),
    means AS (
        SELECT model_name, f.name AS feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS mean
        FROM ({MODEL_FEATURES}) LEFT JOIN splits USING (model_name, pos)
        WHERE model_name IN (SELECT model_name FROM saved_models WHERE len(trees) > 0) GROUP BY ALL)
    SELECT model_name, feature, n_splits,
           coalesce(mean / nullif(sum(mean) OVER (PARTITION BY model_name), 0), 0) AS importance,
           row_number() OVER (PARTITION BY model_name ORDER BY mean DESC, feature)::INT AS rank, rank <= 5 AS is_top
    FROM means"""
