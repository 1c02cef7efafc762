-- uses: account_logins, timely_payments
SELECT login_id, account_id, l.event_time AS login_time, count(*) AS n_payments,
       min(p.event_time) AS first_payment_time, sum(greatest(amount, 0)) AS amount_at_risk
FROM account_logins l JOIN timely_payments p USING (account_id)
WHERE l.received_at <= l.event_time + INTERVAL 24 HOUR
  AND success_flag = 1 AND l.device_seen_before = 0 AND password_reset_recent = 1
  AND p.event_time BETWEEN l.event_time AND l.event_time + INTERVAL 1 HOUR
GROUP BY ALL
