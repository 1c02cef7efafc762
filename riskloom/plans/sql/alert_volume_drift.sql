-- uses: decided_payments
WITH outcomes AS (
    SELECT 'recommended_action' AS measure, unnest(['approve', 'review', 'challenge']) AS outcome
    UNION ALL SELECT 'priority_band', unnest(['low', 'medium', 'high'])
)
SELECT measure, outcome,
       count(*) FILTER (split = 'train' AND outcome IN (recommended_action, priority_band)) AS n_train,
       count(*) FILTER (split = 'holdout' AND outcome IN (recommended_action, priority_band)) AS n_holdout,
       n_train / nullif(count(*) FILTER (split = 'train'), 0) AS train_share,
       n_holdout / nullif(count(*) FILTER (split = 'holdout'), 0) AS holdout_share,
       holdout_share - train_share AS share_change
FROM outcomes LEFT JOIN decided_payments ON true
GROUP BY measure, outcome
