-- uses: segmented_decisions
WITH pooled AS (
    SELECT *, date_trunc('month', event_time)::DATE AS month_start, IF(recommended_action = 'approve', 0, 1) AS alert,
           avg(alert) OVER (PARTITION BY month_start, segment_name) AS pooled_rate
    FROM segmented_decisions
)
SELECT month_start, segment_name, segment_value, count(*) AS n_payments, count(*) FILTER (alert = 1) AS n_alerts,
       avg(alert) AS alert_rate, alert_rate / nullif(pooled_rate, 0) AS parity_ratio,
       avg(alert) FILTER (label_fraud = 0) AS false_positive_rate
FROM pooled GROUP BY month_start, segment_name, segment_value, pooled_rate
