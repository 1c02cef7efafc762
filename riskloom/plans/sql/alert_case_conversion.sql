-- uses: payment_alerts, case_states
SELECT date_trunc('month', event_time)::DATE AS month_start, trigger_source,
       count(DISTINCT alert_id) AS n_alerts,
       count(DISTINCT alert_id) FILTER (case_id IS NOT NULL) AS n_with_case,
       count(DISTINCT alert_id) FILTER (review_outcome = 'substantiated') AS n_substantiated,
       n_with_case / n_alerts AS conversion_rate,
       n_substantiated / nullif(n_with_case, 0) AS substantiation_rate
FROM payment_alerts LEFT JOIN case_states USING (transaction_id)
GROUP BY month_start, trigger_source
