-- uses: fraud_status
WITH RECURSIVE holdings AS (
    SELECT account_id, 'device ' || device_id AS held FROM payments
    UNION SELECT account_id, 'device ' || device_id FROM login_events WHERE success_flag = 1
    UNION SELECT account_id, 'browser ' || nullif(browser_fingerprint, '') FROM login_events WHERE success_flag = 1
), ties AS (
    SELECT DISTINCT a.account_id, b.account_id AS other_id FROM holdings a JOIN holdings b USING (held)
    WHERE a.account_id <> b.account_id
), reached AS (
    SELECT account_id, account_id AS origin FROM ties GROUP BY account_id HAVING account_id < min(other_id)
    UNION SELECT other_id, origin FROM reached JOIN ties USING (account_id)
), members AS (
    SELECT account_id, min(origin) AS ring_id FROM reached GROUP BY account_id
), rings AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_size,
           count(DISTINCT account_id) FILTER (is_fraud = 1) AS ring_fraud_accounts,
           count(DISTINCT case_id) AS ring_cases
    FROM members LEFT JOIN fraud_status USING (account_id) LEFT JOIN investigations USING (account_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id) WHERE ring_size >= 3
