-- uses: scoped_edges, fraud_status
SELECT node_type, node_id, count(*) AS n_accounts, count(*) FILTER (is_fraud = 1) AS n_fraud_accounts,
       avg(is_fraud) AS neighbor_fraud_ratio
FROM scoped_edges JOIN fraud_status ON to_type = 'account' AND to_id = account_id
WHERE scope = 'all'
GROUP BY node_type, node_id
