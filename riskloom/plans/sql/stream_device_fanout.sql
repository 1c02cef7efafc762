SELECT device_id, count(*) AS n_accounts, min(first_use) AS first_used,
       list(first_use ORDER BY first_use)[3] AS fanout_time
FROM (
    SELECT device_id, account_id, min(event_time) AS first_use
    FROM payments WHERE device_id IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
)
GROUP BY device_id HAVING count(*) >= 3
