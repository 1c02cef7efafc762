-- The entity graph of each scope, every link in both directions.
-- uses: scoped_payments
WITH linking AS (
    SELECT * FROM scoped_payments
    WHERE scope <> 'timely'
      AND device_id IS NOT NULL AND counterparty_account_id IS NOT NULL AND label_fraud IS NOT NULL
), links AS (
    SELECT scope, account_id, 'device' AS kind, device_id AS id FROM linking
    UNION SELECT scope, account_id, 'counterparty', counterparty_account_id FROM linking
)
SELECT scope, 'account' AS node_type, account_id AS node_id, kind AS to_type, id AS to_id FROM links
UNION ALL SELECT scope, kind, id, 'account', account_id FROM links
