-- Each payment once for every set of payments that is worked out on its own.
-- uses: account_payments, timely_payments
SELECT 'all' AS scope, * FROM account_payments
UNION ALL SELECT split, * FROM account_payments
UNION ALL SELECT 'timely', * FROM timely_payments
