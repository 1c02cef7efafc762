-- Every node with its degree, the size of its graph, and whether it is an account with fraud.
-- uses: scoped_payments, scoped_edges
SELECT scope, node_type, node_id, degree,
       count(*) OVER (PARTITION BY scope) AS n,
       coalesce(is_fraud, 0) AS is_fraud
FROM (SELECT scope, node_type, node_id, count(*) AS degree FROM scoped_edges GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT scope, 'account' AS node_type, account_id AS node_id, 1 AS is_fraud
    FROM scoped_payments WHERE label_fraud = 1
) USING (scope, node_type, node_id)
