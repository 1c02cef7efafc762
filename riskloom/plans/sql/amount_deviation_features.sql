-- uses: scoped_windows
SELECT transaction_id, account_id, amount_rolling_mean, amount_rolling_std, amount_z
FROM scoped_windows WHERE scope = 'all'
