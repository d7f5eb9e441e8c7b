"""DuckDB reference SQL for the monitoring streams' output after all rows are processed."""

from crashcast.plans.requests_sql import MODEL_FEATURES, REQUEST_CATEGORY_MAP
from crashcast.plans.shared_sql import VALID_SCORES

MONTHLY_CONFUSION_COUNTS = f"""
    SELECT model, date_trunc('month', scored_at)::DATE AS month_start, severity, predicted, count(*) AS n_rows
    FROM ({VALID_SCORES}) GROUP BY ALL"""

UNSEEN_CATEGORIES = f"""
    SELECT entry.key AS feature, entry.value AS category, count(DISTINCT request_id) AS n_requests,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (SELECT request_id, received_at, unnest(map_entries({REQUEST_CATEGORY_MAP})) AS entry FROM requests)
    JOIN ({MODEL_FEATURES}) ON model_name = 'basic' AND f.name = entry.key
    WHERE NOT list_contains(f.categories, entry.value) GROUP BY ALL"""
