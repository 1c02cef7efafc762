-- uses: scoped_rules
WITH fixed_range AS (
    SELECT min(anomaly_score) AS lowest, max(anomaly_score) AS highest FROM score_log WHERE scored_at < '2025-10-01'
), scored AS (
    SELECT *, CASE WHEN highest - lowest < 1e-12 OR anomaly_score < lowest THEN 0 WHEN anomaly_score > highest THEN 1
                   ELSE (anomaly_score - lowest) / (highest - lowest) END AS anomaly_score_norm,
           CASE WHEN amount < 0 THEN 0 WHEN amount > 3000 THEN 1 ELSE amount / 3000 END AS severity
    FROM scoped_rules JOIN (SELECT DISTINCT * FROM score_log) USING (transaction_id), fixed_range
    WHERE scope = 'timely' AND scored_at BETWEEN event_time AND event_time + INTERVAL 48 HOUR
)
SELECT transaction_id, account_id,
       0.40 * hgb_score + 0.25 * logit_score + 0.20 * anomaly_score_norm + 0.15 * (rule_score / 4) AS fraud_score,
       0.70 * fraud_score + 0.30 * severity AS investigation_priority_score,
       IF(fraud_score >= 0.45, 'challenge', 'review') AS recommended_action,
       CASE WHEN investigation_priority_score >= 0.35 THEN 'high'
            WHEN investigation_priority_score >= 0.25 THEN 'medium' ELSE 'low' END AS priority_band,
       reason_codes
FROM scored WHERE fraud_score >= 0.25
