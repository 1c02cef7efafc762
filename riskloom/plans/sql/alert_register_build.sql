-- uses: payment_alerts
SELECT transaction_id, alert_id, event_time, trigger_source, model_score,
       count(*) OVER (PARTITION BY transaction_id) AS n_alerts,
       CASE WHEN model_score >= 0.7 THEN 'high' WHEN model_score >= 0.4 THEN 'medium' ELSE 'low' END AS alert_priority,
       IF(transaction_id IN (SELECT transaction_id FROM investigations), 'investigated', 'pending') AS review_outcome,
       IF(label_fraud = 1, round(0.2 * amount::DECIMAL(18, 2), 2), 0)::DOUBLE AS recovery_amount
FROM payment_alerts
LEFT JOIN (SELECT DISTINCT transaction_id, amount, label_fraud FROM payments) USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time, alert_id) = 1
