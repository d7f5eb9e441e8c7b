"""DuckDB reference queries for the evaluation jobs."""

from crashcast.plans.shared_sql import VALID_PROBABILITIES_CHECK, VALID_SCORES, each

_MODELS = "(SELECT unnest(['network', 'trees']) AS model)"
_MODEL_CLASSES = f"(SELECT model, unnest([1, 2, 3, 4]) AS k FROM {_MODELS})"
_ONE_VS_REST_SCORES = f"(SELECT *, unnest([1, 2, 3, 4]) AS k FROM ({VALID_SCORES}))"


def _class_metrics_sql(group_keys: str) -> str:
    return f"""
        SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
        FROM (
            SELECT {group_keys}, k, count(*) FILTER (severity = k) AS support, sum(loss) FILTER (severity = k) AS loss,
                   coalesce(avg((severity = k)::INT) FILTER (predicted = k), 0) AS "precision",
                   coalesce(avg((predicted = k)::INT) FILTER (severity = k), 0) AS recall
            FROM {_ONE_VS_REST_SCORES} WHERE k IN (severity, predicted) GROUP BY {group_keys}, k)"""


def _summary_metrics_sql(group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, sum(support)::BIGINT AS n_rows, sum(recall * support) / n_rows AS accuracy,
               sum(loss) / n_rows AS log_loss, sum(f1 * support) / n_rows AS f1_weighted
        FROM ({_class_metrics_sql(group_keys)}) GROUP BY {group_keys}"""


CONFUSION_MATRIX = f"""
    SELECT model, severity, predicted, count(score_id) AS n_rows
    FROM (SELECT model, k AS severity, unnest([1, 2, 3, 4]) AS predicted FROM {_MODEL_CLASSES})
    LEFT JOIN ({VALID_SCORES}) USING (model, severity, predicted) GROUP BY ALL"""

_METRICS = ('"precision"', "recall", "f1")
_AVERAGES = {
    "accuracy": "sum(recall * support) / sum(support)",
    "macro avg": "avg(@)",
    "weighted avg": "sum(@ * support) / sum(support)",
}
CLASSIFICATION_REPORT = f"""
    WITH classes AS ({_class_metrics_sql("model")})
    SELECT model, k::VARCHAR AS entry, "precision", recall, f1, support FROM classes""" + "".join(
    f" UNION ALL SELECT model, '{entry}', {each(template, _METRICS)}, sum(support)::BIGINT FROM classes GROUP BY model"
    for entry, template in _AVERAGES.items()
)

CLASS_AUC = f"""
    WITH ranked AS (
        SELECT model, k, severity = k AS positive,
               rank() OVER (PARTITION BY model, k ORDER BY p[k]) + (count(*) OVER (PARTITION BY model, k, p[k]) - 1) / 2
                   AS mid_rank
        FROM {_ONE_VS_REST_SCORES})
    SELECT model, k AS severity, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
           (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM {_MODEL_CLASSES} LEFT JOIN ranked USING (model, k) GROUP BY model, k"""

MODEL_METRICS = f"""
    SELECT model, coalesce(n_rows, 0) AS n_rows, accuracy, log_loss, f1_weighted, roc_auc
    FROM (SELECT model, CASE WHEN count(auc) = 4 THEN avg(auc) END AS roc_auc FROM ({CLASS_AUC}) GROUP BY model)
    LEFT JOIN ({_summary_metrics_sql("model")}) USING (model)"""

METRICS_BY_CITY = _summary_metrics_sql("model, state, city")

BLEND_RESULTS = f"""
    WITH blends AS (
        SELECT w, severity, [w / 100 * network[k] + (100 - w) / 100 * trees[k] FOR k IN range(1, 5)] AS p
        FROM (SELECT *, unnest(range(0, 101, 10))::INT AS w FROM model_scores)
        WHERE severity BETWEEN 1 AND 4 AND {each(VALID_PROBABILITIES_CHECK, ("network", "trees"), " AND ")})
    SELECT *, row_number() OVER (ORDER BY log_loss, network_percent) = 1 AS is_best
    FROM (
        SELECT w AS network_percent, count(*) AS n_rows,
               avg((list_position(p, list_max(p)) = severity)::INT) AS accuracy,
               avg(-ln(greatest(p[severity], 1e-7))) AS log_loss
        FROM blends GROUP BY w)"""
