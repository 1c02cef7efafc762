-- uses: account_payments
WITH wakings AS (
    SELECT transaction_id, account_id, event_time,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER history)) // 86400000000 AS silent_days
    FROM account_payments LEFT JOIN accounts USING (account_id)
    WINDOW history AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
    QUALIFY silent_days >= 90 OR (silent_days IS NULL AND dormant_flag = 1)
)
SELECT w.transaction_id, account_id, w.event_time, silent_days::INTEGER AS silent_days, count(*) AS payments_24h,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS amount_24h,
       count(*) FILTER (device_seen_before = 0) AS new_device_payments
FROM wakings w JOIN account_payments p USING (account_id)
WHERE p.event_time >= w.event_time AND p.event_time < w.event_time + INTERVAL 24 HOUR
GROUP BY ALL
