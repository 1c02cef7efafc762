-- Distinct logins that have an account.
SELECT DISTINCT * FROM login_events WHERE account_id IS NOT NULL
