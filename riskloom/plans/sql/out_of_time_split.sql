SELECT CASE WHEN account_id IS NULL THEN 'rejected'
            WHEN event_time < '2025-10-01' THEN 'train' ELSE 'holdout' END AS split,
       count(*) AS n_payments, count(DISTINCT account_id) AS n_accounts,
       min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) FILTER (label_fraud = 1) AS n_fraud, count(*) FILTER (label_ato = 1) AS n_ato,
       count(*) FILTER (label_fraud IS NULL) AS n_unlabelled,
       avg(label_fraud) AS fraud_rate, avg(label_ato) AS ato_rate
FROM (SELECT DISTINCT * FROM payments) GROUP BY split
