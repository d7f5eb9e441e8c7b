"""DuckDB reference query for traffic feature propagation on the road network."""

from crashcast.plans.shared_sql import each, is_finite_vector_sql

PROPAGATED_FEATURES = f"""
    WITH nodes AS (SELECT node_id, features FROM road_nodes WHERE {is_finite_vector_sql("features", 8)}),
    links AS (
        SELECT i, j, max(weight) AS weight
        FROM (SELECT unnest([src_node, dst_node]) AS i, unnest([dst_node, src_node]) AS j, weight FROM road_links)
        WHERE i <> j AND isfinite(weight) AND weight > 0
          AND i IN (SELECT node_id FROM nodes) AND j IN (SELECT node_id FROM nodes)
        GROUP BY i, j
        UNION ALL
        SELECT node_id, node_id, 1 FROM nodes),
    shares AS (
        SELECT i, j, sum(weight) OVER (PARTITION BY i) AS degree,
               weight / sqrt(sum(weight) OVER (PARTITION BY i) * sum(weight) OVER (PARTITION BY j)) AS share
        FROM links),
    first_hop AS (
        SELECT i AS node_id, degree, [{each("sum(share * features[@])", range(1, 9))}] AS hop1
        FROM shares JOIN nodes ON j = nodes.node_id GROUP BY i, degree),
    second_hop AS (
        SELECT i AS node_id, [{each("sum(share * hop1[@])", range(1, 9))}] AS hop2
        FROM shares JOIN first_hop ON j = first_hop.node_id GROUP BY i)
    SELECT node_id, degree, hop1, hop2 FROM first_hop JOIN second_hop USING (node_id)"""
