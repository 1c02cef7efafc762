-- uses: decided_payments
SELECT customer_id, historical_risk_band, count(DISTINCT account_id) AS n_accounts, count(*) AS n_payments,
       count(*) FILTER (recommended_action <> 'approve') AS n_alerts,
       coalesce(sum(amount::DECIMAL(18, 2)) FILTER (recommended_action <> 'approve'), 0)::DOUBLE AS alerted_amount,
       avg(fraud_score) AS mean_fraud_score, max(fraud_score) AS max_fraud_score,
       first(transaction_id ORDER BY fraud_score DESC, transaction_id)
           FILTER (fraud_score IS NOT NULL) AS riskiest_transaction_id
FROM decided_payments JOIN accounts USING (account_id) LEFT JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, historical_risk_band
