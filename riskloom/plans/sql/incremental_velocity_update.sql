-- uses: account_payments, velocity_features
WITH loads AS (
    SELECT *, CASE WHEN received_at < '2025-10-01' THEN 1 WHEN received_at < '2025-11-01' THEN 2
                   WHEN received_at < '2025-12-01' THEN 3 ELSE 4 END AS load_no
    FROM account_payments
), after_own_load AS (
    SELECT transaction_id, load_no, count(amount) OVER (
        PARTITION BY latest_load, account_id ORDER BY event_time
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS first_txn_count_24h
    FROM loads JOIN range(1, 5) AS stages(latest_load) ON load_no <= latest_load
    QUALIFY load_no = latest_load
)
SELECT * EXCLUDE (account_id) FROM after_own_load JOIN velocity_features USING (transaction_id)
