-- Scored payments with all their columns, fused scores, action and priority.
-- uses: scoped_rules
WITH scored AS (
    SELECT *,
           min(anomaly_score) OVER (PARTITION BY split) AS lowest,
           max(anomaly_score) OVER (PARTITION BY split) AS highest
    FROM scoped_rules JOIN (SELECT DISTINCT * FROM score_log) USING (transaction_id)
    WHERE scope = 'all'
)
SELECT *,
       IF(highest - lowest < 1e-12, 0, (anomaly_score - lowest) / (highest - lowest)) AS anomaly_score_norm,
       0.40 * hgb_score + 0.25 * logit_score + 0.20 * anomaly_score_norm + 0.15 * (rule_score / 4) AS blend,
       CASE WHEN blend < 0 THEN 0 WHEN blend > 1 THEN 1 ELSE blend END AS fraud_score,
       CASE WHEN amount < 0 THEN 0 WHEN amount > 3000 THEN 1 ELSE amount / 3000 END AS severity,
       0.70 * fraud_score + 0.30 * severity AS investigation_priority_score,
       CASE WHEN fraud_score >= 0.45 THEN 'challenge'
            WHEN fraud_score >= 0.25 THEN 'review' ELSE 'approve' END AS recommended_action,
       CASE WHEN investigation_priority_score >= 0.35 THEN 'high'
            WHEN investigation_priority_score >= 0.25 THEN 'medium' ELSE 'low' END AS priority_band
FROM scored
