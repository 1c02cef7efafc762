-- Each logged score of each payment, with the label that it is judged against.
-- uses: account_payments
SELECT split, event_time, score_name, score, IF(score_name = 'ato_score', label_ato, label_fraud) AS outcome
FROM (
    UNPIVOT (SELECT DISTINCT * FROM score_log)
    ON logit_score, hgb_score, anomaly_score, ato_score INTO NAME score_name VALUE score
)
JOIN account_payments USING (transaction_id)
WHERE outcome IS NOT NULL
