-- uses: case_states
SELECT case_id, transaction_id, case_status, review_outcome, investigator_team, confirmed_loss, recovery_amount,
       opened_at, updated_at, n_updates
FROM case_states
JOIN (
    SELECT case_id, min(updated_at) AS opened_at, count(DISTINCT updated_at) AS n_updates
    FROM investigations GROUP BY case_id
) USING (case_id)
