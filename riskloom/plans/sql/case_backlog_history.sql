WITH calendar AS (
    SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM investigations
), states AS (
    SELECT *, backlog_date - min(updated_at::DATE) OVER (PARTITION BY case_id) AS age
    FROM calendar JOIN investigations ON updated_at::DATE <= backlog_date
    QUALIFY row_number() OVER (PARTITION BY backlog_date, case_id ORDER BY updated_at DESC) = 1
)
SELECT backlog_date, investigator_team, case_status, count(*) AS n_cases,
       median(age) AS median_age_days, max(age)::INT AS max_age_days,
       coalesce(sum(round(amount * 100)), 0) / 100 AS exposure
FROM states LEFT JOIN (SELECT DISTINCT transaction_id, amount FROM payments WHERE amount > 0) USING (transaction_id)
WHERE case_status != 'closed'
GROUP BY ALL
