-- Payments that arrived within 24 hours.
-- uses: account_payments
SELECT * FROM account_payments WHERE received_at <= event_time + INTERVAL 24 HOUR
