-- uses: fraud_status, device_pairs, case_states
WITH RECURSIVE walks AS (
    SELECT account_id, 0 AS hops, account_id AS source_id FROM case_states WHERE review_outcome = 'substantiated'
    UNION SELECT other_id, hops + 1, source_id FROM walks JOIN device_pairs USING (account_id) WHERE hops < 6
)
SELECT account_id, hops, source_id AS nearest_source_id
FROM fraud_status LEFT JOIN walks USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY hops, source_id) = 1
