-- Every paying account, and whether it has a confirmed fraud.
SELECT account_id, coalesce(max(label_fraud), 0) AS is_fraud
FROM payments WHERE account_id IS NOT NULL GROUP BY account_id
