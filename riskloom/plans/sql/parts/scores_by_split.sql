-- The logged and fused scores as `drift_values`.
-- uses: decided_payments
SELECT name, IF(split = 'train', 'baseline', split) AS period, value
FROM decided_payments UNPIVOT INCLUDE NULLS (
    value FOR name IN (logit_score, hgb_score, anomaly_score, fraud_score, investigation_priority_score)
)
