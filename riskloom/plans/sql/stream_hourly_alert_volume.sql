SELECT date_trunc('hour', event_time) AS hour_start,
       CASE WHEN model_score >= 0.45 THEN 'challenge'
            WHEN model_score >= 0.25 THEN 'review' ELSE 'approve' END AS recommended_action,
       CASE WHEN model_score >= 0.7 THEN 'high' WHEN model_score >= 0.4 THEN 'medium' ELSE 'low' END AS alert_priority,
       count(DISTINCT alert_id) AS n_alerts
FROM alerts GROUP BY ALL
