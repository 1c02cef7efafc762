-- uses: account_payments, account_logins
WITH successes AS (
    SELECT * FROM account_logins WHERE success_flag = 1
    QUALIFY login_id = max(login_id) OVER (PARTITION BY account_id, event_time)
)
SELECT transaction_id,
       (SELECT count(*) FROM account_logins f
        WHERE f.account_id = p.account_id AND f.success_flag = 0
          AND f.event_time >= p.event_time - INTERVAL 24 HOUR AND f.event_time < p.event_time
       ) AS failed_logins_prior_24h,
       l.login_id AS last_login_id,
       (epoch_us(p.event_time) - epoch_us(l.event_time)) // 1000000 AS seconds_since_login,
       l.password_reset_recent,
       l.device_id = p.device_id AS same_device
FROM account_payments p
ASOF LEFT JOIN successes l ON p.account_id = l.account_id AND p.event_time >= l.event_time
