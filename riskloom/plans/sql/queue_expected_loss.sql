-- uses: decided_payments, case_states
SELECT recommended_action, priority_band, count(*) AS n_payments,
       sum(greatest(amount, 0)) AS exposure,
       coalesce(sum(0.4 * fraud_score * greatest(amount, 0)), 0) AS expected_loss,
       coalesce(sum(0.25 * fraud_score * greatest(amount, 0)), 0) AS expected_recovery,
       coalesce(sum(n), 0)::BIGINT AS n_cases,
       coalesce(sum(loss), 0) AS confirmed_loss
FROM decided_payments
LEFT JOIN (
    SELECT transaction_id, count(*) AS n, sum(confirmed_loss) AS loss FROM case_states GROUP BY transaction_id
) USING (transaction_id)
GROUP BY recommended_action, priority_band
