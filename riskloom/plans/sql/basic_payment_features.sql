-- uses: account_payments
SELECT transaction_id, customer_id, product_type, avg_monthly_turnover, current_balance, dormant_flag,
       customer_segment, age_band, historical_risk_band,
       hour(event_time)::INTEGER AS hour, (isodow(event_time) - 1)::INTEGER AS dayofweek,
       month(event_time)::INTEGER AS month, IF(isodow(event_time) >= 6, 1, 0) AS is_weekend,
       ln(1 + IF(amount < 0, 0, amount)) AS log_amount,
       IF(device_seen_before = 0, 1, 0) AS is_new_device, IF(geo_seen_before = 0, 1, 0) AS is_new_geo,
       CASE WHEN ratio < 0 THEN 0 WHEN ratio > 5 THEN 5 ELSE ratio END AS high_amount_vs_turnover
FROM (
    SELECT *, amount / nullif(coalesce(avg_monthly_turnover, 5000) + 1, 0) AS ratio
    FROM account_payments LEFT JOIN accounts USING (account_id) LEFT JOIN customers USING (customer_id)
)
