-- uses: decided_payments
WITH scores AS (
    UNPIVOT decided_payments ON logit_score, hgb_score, fraud_score, investigation_priority_score
    INTO NAME score_name VALUE score
), ranges AS (
    SELECT score_name, IF(min(score) = max(score), 0.5, 0) AS margin, min(score) - margin AS low,
           (max(score) + margin - low) / 50 AS width, unnest(range(50))::INTEGER AS bin_no
    FROM scores GROUP BY score_name
)
SELECT score_name, split, bin_no, low + width * bin_no AS bin_low, low + width * (bin_no + 1) AS bin_high,
       count(*) AS n_payments,
       count(*) FILTER (label_fraud = 1) AS n_fraud, count(*) FILTER (label_fraud = 0) AS n_legit
FROM scores JOIN ranges USING (score_name)
WHERE score >= bin_low - 1e-12 AND (score < bin_high - 1e-12 OR bin_no = 49)
GROUP BY score_name, split, bin_no, low, width
