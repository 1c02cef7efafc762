-- uses: decided_payments, case_states
WITH alerted AS (
    SELECT *, IF(recommended_action = 'review', 'L1_L2', 'L2_L3') AS queue_name,
           max(investigation_priority_score) OVER (
               ORDER BY investigation_priority_score RANGE BETWEEN CURRENT ROW AND 1e-14 FOLLOWING
           ) AS tied_at
    FROM decided_payments WHERE recommended_action <> 'approve'
), latest_cases AS (
    SELECT * FROM case_states
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, case_id DESC) = 1
)
SELECT transaction_id, queue_name,
       row_number() OVER (ORDER BY tied_at DESC NULLS LAST, transaction_id) AS overall_rank,
       row_number() OVER (PARTITION BY queue_name ORDER BY tied_at DESC NULLS LAST, transaction_id) AS queue_rank,
       investigation_priority_score, priority_band, case_id, case_status, investigator_team
FROM alerted LEFT JOIN latest_cases USING (transaction_id)
