-- uses: scoped_windows, scoped_graph_features
WITH training AS (SELECT * FROM scoped_windows WHERE scope = 'train')
SELECT transaction_id, account_id,
       coalesce(graph_degree, 0) AS graph_degree,
       coalesce(graph_pagerank, 0) AS graph_pagerank,
       coalesce(graph_community_fraud_ratio, 0) AS graph_community_fraud_ratio,
       amount / nullif(frozen_median + 1, 0) AS peer_amount_ratio,
       (amount - coalesce(amount_rolling_mean, (SELECT median(amount) FROM training)))
           / (amount_rolling_std + 1) AS amount_z
FROM scoped_windows w
LEFT JOIN (SELECT * FROM scoped_graph_features WHERE scope = 'train') USING (account_id)
LEFT JOIN (SELECT DISTINCT merchant_category, peer_median AS frozen_median FROM training) USING (merchant_category)
WHERE w.scope = 'all' AND split = 'holdout'
