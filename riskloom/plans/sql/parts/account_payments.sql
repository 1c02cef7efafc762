-- Distinct payments that have an account, with their split.
SELECT DISTINCT *, IF(event_time < TIMESTAMP '2025-10-01', 'train', 'holdout') AS split
FROM payments
WHERE account_id IS NOT NULL
