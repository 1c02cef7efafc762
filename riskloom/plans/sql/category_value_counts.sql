WITH categories AS (
    SELECT 'customers.customer_segment' AS source_column, customer_id AS id, customer_segment AS category FROM customers
    UNION SELECT 'customers.age_band', customer_id, age_band FROM customers
    UNION SELECT 'customers.historical_risk_band', customer_id, historical_risk_band FROM customers
    UNION SELECT 'payments.label_fraud', transaction_id, label_fraud::VARCHAR FROM payments
    UNION SELECT 'payments.label_ato', transaction_id, label_ato::VARCHAR FROM payments
    UNION SELECT 'login_events.label_ato', login_id, label_ato::VARCHAR FROM login_events
)
SELECT source_column, category, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY source_column) AS row_share
FROM categories WHERE category IS NOT NULL
GROUP BY source_column, category
