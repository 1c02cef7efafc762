-- uses: account_payments
WITH rates AS (
    SELECT split, dimension, dimension_value, count(*) AS n_payments, count(label_fraud) AS n_labelled,
           count(*) FILTER (label_fraud = 1) AS n_fraud, avg(label_fraud) AS fraud_rate
    FROM (
        UNPIVOT account_payments ON channel, merchant_category, device_seen_before::VARCHAR, geo_seen_before::VARCHAR
        INTO NAME dimension VALUE dimension_value
    )
    GROUP BY split, dimension, dimension_value
)
SELECT *, IF(fraud_rate IS NULL, NULL,
             rank() OVER (PARTITION BY split, dimension ORDER BY fraud_rate DESC NULLS LAST))::INTEGER AS rate_rank
FROM rates
