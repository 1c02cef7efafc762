-- uses: account_logins
WITH signals AS (
    SELECT login_id, account_id,
           IF(success_flag = 0, 1, 0) AS is_failed,
           IF(device_seen_before = 0, 1, 0) AS is_new_device,
           IF(password_reset_recent = 1, 1, 0) AS is_reset,
           IF(geo_hash <> lag(geo_hash) OVER (PARTITION BY account_id ORDER BY event_time, login_id),
              1, 0) AS geo_changed,
           count(*) FILTER (success_flag = 0) OVER (
               PARTITION BY account_id ORDER BY event_time
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS failed_prior_24h,
           1 / (1 + exp(2.5 - 1.2 * is_new_device - 0.8 * is_reset - 0.6 * is_failed)) AS p
    FROM account_logins
)
SELECT * EXCLUDE (p), least(p * 0.015 / greatest(avg(p) OVER (), 1e-8), 0.80) AS takeover_risk FROM signals
