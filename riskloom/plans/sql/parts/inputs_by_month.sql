-- The stamped inputs as `drift_values`: each month, and the training period as the baseline.
-- uses: account_payments
WITH inputs AS (
    SELECT * FROM account_payments UNPIVOT INCLUDE NULLS (value FOR name IN (
        amount, merchant_risk, channel_risk, device_risk, geo_distance_score, failed_logins_24h,
        new_payee_recent, shared_counterparty_risk, num_linked_accounts
    ))
)
SELECT name, strftime(event_time, '%Y-%m-01') AS period, value FROM inputs
UNION ALL SELECT name, 'baseline', value FROM inputs WHERE split = 'train'
