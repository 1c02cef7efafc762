WITH referring AS (
    SELECT 'payments.account_id' AS source_column, t::VARCHAR AS whole_row, account_id AS id,
           account_id IN (SELECT account_id FROM accounts) AS known FROM payments t
    UNION ALL SELECT 'payments.counterparty_account_id', t::VARCHAR, counterparty_account_id,
           counterparty_account_id IN (SELECT account_id FROM accounts) FROM payments t
    UNION ALL SELECT 'payments.device_id', t::VARCHAR, device_id,
           device_id IN (SELECT device_id FROM devices) FROM payments t
    UNION ALL SELECT 'login_events.account_id', t::VARCHAR, account_id,
           account_id IN (SELECT account_id FROM accounts) FROM login_events t
    UNION ALL SELECT 'login_events.device_id', t::VARCHAR, device_id,
           device_id IN (SELECT device_id FROM devices) FROM login_events t
    UNION ALL SELECT 'accounts.customer_id', t::VARCHAR, customer_id,
           customer_id IN (SELECT customer_id FROM customers) FROM accounts t
    UNION ALL SELECT 'score_log.transaction_id', t::VARCHAR, transaction_id,
           transaction_id IN (SELECT transaction_id FROM payments) FROM score_log t
    UNION ALL SELECT 'alerts.entity_id', t::VARCHAR, entity_id,
           entity_id IN (SELECT transaction_id FROM payments) FROM alerts t
    UNION ALL SELECT 'investigations.transaction_id', t::VARCHAR, transaction_id,
           transaction_id IN (SELECT transaction_id FROM payments) FROM investigations t
)
SELECT source_column,
       count(DISTINCT whole_row) AS n_rows,
       count(*) - n_rows AS n_repeats,
       count(DISTINCT whole_row) FILTER (id IS NULL) AS n_null,
       count(DISTINCT whole_row) FILTER (id IS NOT NULL AND NOT known) AS n_orphan_rows,
       count(DISTINCT id) FILTER (NOT known) AS n_orphan_keys
FROM referring GROUP BY source_column
