SELECT *, row_number() OVER (ORDER BY account_id NULLS LAST, event_time, transaction_id) AS sequence_no
FROM (SELECT DISTINCT transaction_id, account_id, event_time FROM payments)
