-- uses: account_payments, payment_alerts
WITH alerted AS (
    SELECT account_id, count(*) AS n
    FROM payment_alerts JOIN account_payments USING (transaction_id)
    WHERE model_score >= 0.7 GROUP BY account_id
), pairs AS (
    SELECT device_id, account_id, count(*) AS n_payments, count(*) FILTER (label_fraud = 1) AS n_fraud_payments,
           max(event_time) AS last_used
    FROM account_payments WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT pairs.*, coalesce(n, 0) AS n_high_alerts, count(n) OVER (PARTITION BY device_id) AS n_alerted_accounts
FROM pairs LEFT JOIN alerted USING (account_id)
QUALIFY n_alerted_accounts > 0
