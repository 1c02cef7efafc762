-- uses: case_states
WITH decisions AS (
    SELECT transaction_id, case_id, (review_outcome = 'substantiated')::INTEGER AS decided
    FROM case_states
    WHERE case_status = 'closed' AND review_outcome IN ('substantiated', 'not_substantiated')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, case_id DESC) = 1
)
SELECT DISTINCT transaction_id, label_fraud AS old_label, coalesce(decided, label_fraud) AS new_label, case_id,
       new_label IS DISTINCT FROM old_label AS changed
FROM payments LEFT JOIN decisions USING (transaction_id)
