WITH paid AS (SELECT DISTINCT * FROM payments), ends AS (
    SELECT account_id, 'device' AS kind, device_id AS id, 'account_to_device' AS edge_type FROM paid
    UNION ALL SELECT account_id, 'account', counterparty_account_id, 'transaction_to_counterparty' FROM paid
    UNION ALL SELECT account_id, 'device', device_id, 'login_to_device' FROM (SELECT DISTINCT * FROM login_events)
)
SELECT 'account' AS src_entity_type, account_id AS src_entity_id, kind AS dst_entity_type, id AS dst_entity_id,
       edge_type, count(*) AS weight
FROM ends WHERE account_id IS NOT NULL AND id IS NOT NULL
GROUP BY ALL
