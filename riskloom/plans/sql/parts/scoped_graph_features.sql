-- The graph features of every paying account in each scope.
-- uses: scoped_payments, scoped_nodes, scoped_components, scoped_rank_steps
WITH changes AS (
    SELECT scope, step,
           abs(pagerank - lag(pagerank) OVER (PARTITION BY scope, node_type, node_id ORDER BY step)) AS change
    FROM scoped_rank_steps WHERE step <= 50
), stops AS (
    SELECT scope, min(step) AS step
    FROM (SELECT scope, step FROM changes GROUP BY ALL HAVING sum(change) < count(*) * 0.0001)
    GROUP BY scope
), nodes AS (
    SELECT scope, node_id AS account_id, degree, pagerank, community_fraud_ratio
    FROM scoped_nodes
    JOIN scoped_components USING (scope, node_type, node_id)
    LEFT JOIN (SELECT * FROM scoped_rank_steps JOIN stops USING (scope, step)) USING (scope, node_type, node_id)
    WHERE node_type = 'account'
)
SELECT scope, account_id,
       coalesce(degree, 0) AS graph_degree,
       0::DOUBLE AS graph_neighbor_fraud_ratio,
       coalesce(pagerank, 0) AS graph_pagerank,
       coalesce(community_fraud_ratio, 0) AS graph_community_fraud_ratio
FROM (SELECT DISTINCT scope, account_id FROM scoped_payments)
LEFT JOIN nodes USING (scope, account_id)
