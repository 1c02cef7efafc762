-- Velocity, deviation and peer features within each scope.
-- uses: scoped_payments
SELECT *,
       (amount - coalesce(amount_rolling_mean, overall_median)) / (amount_rolling_std + 1) AS amount_z,
       amount / nullif(peer_median + 1, 0) AS peer_amount_ratio
FROM (
    SELECT *,
           count(amount) OVER last_hour AS txn_count_1h,
           count(amount) OVER last_day AS txn_count_24h,
           coalesce(sum(amount::DECIMAL(18, 2)) OVER last_hour, 0)::DOUBLE AS txn_amount_sum_1h,
           count(DISTINCT coalesce('=' || merchant_category, '')) OVER last_hour AS unique_merchants_1h,
           count(DISTINCT device_id) OVER last_day AS unique_devices_24h,
           count(DISTINCT coalesce('=' || geo_hash, '')) OVER last_day AS unique_geos_24h,
           avg(round(amount * 100)) OVER last_ten / 100 AS amount_rolling_mean,
           coalesce(stddev_samp(round(amount * 100)) OVER last_ten / 100, 0) AS amount_rolling_std,
           median(amount) OVER (PARTITION BY scope) AS overall_median,
           IF(merchant_category IS NULL, NULL, median(amount) OVER peers) AS peer_median
    FROM scoped_payments
    WINDOW last_hour AS (PARTITION BY scope, account_id ORDER BY event_time
                         RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           last_day AS (PARTITION BY scope, account_id ORDER BY event_time
                        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           last_ten AS (PARTITION BY scope, account_id ORDER BY event_time, transaction_id
                        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           peers AS (PARTITION BY scope, merchant_category)
)
