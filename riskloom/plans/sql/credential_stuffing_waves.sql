-- uses: account_payments
WITH attempts AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 1 HOUR, true) AS opens_run
    FROM (SELECT DISTINCT * FROM login_events WHERE ip_address != '')
    WINDOW in_order AS (PARTITION BY ip_address ORDER BY event_time, login_id)
), runs AS (
    SELECT *, sum(opens_run::INT) OVER (PARTITION BY ip_address ORDER BY event_time, login_id) AS run_no
    FROM attempts
), waves AS (
    SELECT ip_address, run_no, min(login_id) FILTER (opens_run) AS wave_id,
           count(*) AS wave_logins, count(DISTINCT account_id) AS wave_accounts
    FROM runs
    GROUP BY ip_address, run_no
    HAVING count(DISTINCT account_id) FILTER (success_flag = 0) >= 3
), targets AS (
    SELECT wave_id, account_id, ip_address, wave_logins, wave_accounts,
           count(*) FILTER (success_flag = 0) AS n_failed, min(event_time) FILTER (success_flag = 1) AS entered_at
    FROM runs JOIN waves USING (ip_address, run_no)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT coalesce(sum(round(amount * 100)), 0) / 100
    FROM account_payments AS paid
    WHERE paid.account_id = targets.account_id AND amount > 0
        AND event_time BETWEEN entered_at AND entered_at + INTERVAL 24 HOUR
) AS amount_at_risk
FROM targets
