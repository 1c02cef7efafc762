-- Every ordered pair of different accounts that have paid with the same device.
WITH uses AS (SELECT DISTINCT account_id, device_id FROM payments)
SELECT DISTINCT a.account_id, b.account_id AS other_id
FROM uses a JOIN uses b ON a.device_id = b.device_id AND a.account_id <> b.account_id
