-- uses: decided_payments
SELECT transaction_id, split, rule_score, reason_codes, anomaly_score_norm, fraud_score,
       investigation_priority_score, recommended_action, priority_band
FROM decided_payments
