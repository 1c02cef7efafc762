-- uses: account_payments
WITH unscaled AS (
    SELECT transaction_id,
           1 / (1 + exp(4.2 - (
               IF(merchant_risk > 0.7, 0.9, 0) + IF(channel_risk > 0.5, 1, 0) + IF(device_seen_before = 0, 1.1, 0)
               + IF(geo_seen_before = 0, 0.9, 0) + IF(new_payee_recent = 1, 0.9, 0)
               + IF(num_linked_accounts >= 3, 0.7, 0) + 0.0008 * coalesce(amount, 0)
               + 0.2 * coalesce(failed_logins_24h, 0)))) AS fraud,
           1 / (1 + exp(3.8 - (
               IF(device_seen_before = 0, 1.1, 0) + IF(geo_seen_before = 0, 1, 0)
               + 0.4 * coalesce(failed_logins_24h, 0) + IF(channel = 'mobile_app', 0.8, 0)))) AS takeover
    FROM account_payments
)
SELECT transaction_id,
       least(fraud * 0.035 / greatest(avg(fraud) OVER (), 1e-8), 0.85) AS fraud_probability,
       least(takeover * 0.015 / greatest(avg(takeover) OVER (), 1e-8), 0.80) AS ato_probability
FROM unscaled
