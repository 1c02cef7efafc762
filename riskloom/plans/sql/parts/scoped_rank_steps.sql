-- A hundred steps of PageRank's power iteration, from equal ranks.
-- uses: scoped_edges, scoped_nodes
WITH RECURSIVE steps AS (
    SELECT 0 AS step, scope, node_type, node_id, 1 / n AS pagerank FROM scoped_nodes
    UNION ALL
    SELECT step + 1, scope, to_type, to_id, 0.15::DOUBLE / n + 0.85 * sum(pagerank / degree)
    FROM steps
    JOIN scoped_nodes USING (scope, node_type, node_id)
    JOIN scoped_edges USING (scope, node_type, node_id)
    WHERE step < 100
    GROUP BY step, scope, to_type, to_id, n
)
SELECT * FROM steps
