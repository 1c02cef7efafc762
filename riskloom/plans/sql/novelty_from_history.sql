-- uses: account_payments
SELECT transaction_id,
       IF(device_id IS NULL, NULL,
          event_time = min(event_time) OVER (PARTITION BY account_id, device_id))::INTEGER AS first_device_use,
       IF(geo_hash IS NULL, NULL,
          event_time = min(event_time) OVER (PARTITION BY account_id, geo_hash))::INTEGER AS first_geo_use,
       IF(counterparty_account_id IS NULL, NULL,
          event_time = min(event_time) OVER (PARTITION BY account_id, counterparty_account_id)
       )::INTEGER AS first_payee_use,
       IF(device_id IS NULL, NULL,
          count(DISTINCT account_id) OVER (PARTITION BY device_id ORDER BY event_time)) AS device_accounts_so_far
FROM account_payments
