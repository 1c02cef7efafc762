-- uses: scoped_windows
SELECT transaction_id, account_id, txn_count_1h, txn_count_24h, txn_amount_sum_1h,
       unique_merchants_1h, unique_devices_24h, unique_geos_24h
FROM scoped_windows WHERE scope = 'timely'
