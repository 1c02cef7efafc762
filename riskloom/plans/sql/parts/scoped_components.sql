-- Connected components: the smallest account id spreads until nothing changes.
-- uses: scoped_edges, scoped_nodes
WITH RECURSIVE spread AS (
    SELECT scope, node_type, node_id, IF(node_type = 'account', node_id, NULL) AS smallest, true AS changed
    FROM scoped_nodes
    UNION ALL
    SELECT own.scope, own.node_type, own.node_id,
           least(own.smallest, min(other.smallest)) AS lowered,
           lowered IS DISTINCT FROM own.smallest AS moved
    FROM spread own
    JOIN scoped_edges e USING (scope, node_type, node_id)
    JOIN spread other ON other.scope = e.scope AND other.node_type = e.to_type AND other.node_id = e.to_id
    GROUP BY own.scope, own.node_type, own.node_id, own.smallest
    QUALIFY bool_or(moved) OVER ()
)
SELECT scope, node_type, node_id, component_id,
       count(*) OVER component AS n_nodes,
       count(*) FILTER (node_type = 'account') OVER component AS n_accounts,
       count(*) FILTER (is_fraud = 1) OVER component AS n_fraud_accounts,
       n_fraud_accounts / n_accounts AS community_fraud_ratio
FROM (SELECT scope, node_type, node_id, min(smallest) AS component_id FROM spread GROUP BY ALL)
JOIN scoped_nodes USING (scope, node_type, node_id)
WINDOW component AS (PARTITION BY scope, component_id)
