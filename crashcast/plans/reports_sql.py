"""DuckDB reference queries for the report feature jobs."""

from crashcast.plans.shared_sql import each, is_finite_vector_sql

_VALID_VECTOR_REPORTS = (
    f"SELECT * FROM accident_reports WHERE {is_finite_vector_sql('photo_vector', 16)}"
)

FUSED_FEATURES = f"""
    WITH pictured AS ({_VALID_VECTOR_REPORTS}),
    known AS (
        SELECT report_id, embedding::DOUBLE[] AS e
        FROM (SELECT report_id, unnest(token_ids) AS vec_id FROM pictured) JOIN embeddings USING (vec_id)
        WHERE vec_id <> 0 AND {is_finite_vector_sql("embedding", 64)})
    SELECT report_id, count(e)::INT AS n_tokens,
           [{each("coalesce(avg(e[@]), 0)", range(1, 65))}] || photo_vector AS features
    FROM pictured LEFT JOIN known USING (report_id) GROUP BY report_id, photo_vector"""

PAIR_DIFFERENCES = f"""
    WITH pictured AS ({_VALID_VECTOR_REPORTS})
    SELECT pair_id, is_match, [abs(a.photo_vector[k] - b.photo_vector[k]) FOR k IN range(1, 17)] AS difference,
           list_sum(difference) AS l1_distance
    FROM report_pairs JOIN pictured AS a ON a.report_id = report_a JOIN pictured AS b ON b.report_id = report_b"""
