SELECT DISTINCT transaction_id, account_id,
       0.6 * coalesce(label_fraud, 0) + 0.2 * coalesce(label_ato, 0)
           + 0.2 * CASE WHEN amount < 0 THEN 0 WHEN amount > 2500 THEN 1 ELSE amount / 2500 END AS suspicion,
       IF(suspicion + 0.12 > 0.95, 0.95, suspicion + 0.12) AS review_propensity,
       IF(label_fraud = 1, 'substantiated', NULL) AS proposed_outcome,
       IF(label_fraud = 1, round_even(round(amount * 100) * 2 / 5, 0) / 100, 0) AS loss_estimate,
       IF(label_fraud = 1, round_even(round(amount * 100) / 4, 0) / 100, 0) AS recovery_estimate
FROM payments WHERE label_fraud = 1 OR label_ato = 1
