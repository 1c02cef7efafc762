-- uses: decided_payments
SELECT transaction_id,
       row_number() OVER (ORDER BY investigation_priority_score DESC NULLS LAST, transaction_id)::INTEGER AS queue_rank,
       account_id, amount, fraud_score, investigation_priority_score, recommended_action, priority_band, reason_codes
FROM decided_payments WHERE split = 'holdout'
QUALIFY queue_rank <= 20
