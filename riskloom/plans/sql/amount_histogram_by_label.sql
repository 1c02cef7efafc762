-- uses: account_payments
WITH amounts AS (
    SELECT label_fraud, round(least(amount, 3000) * 100)::BIGINT AS cents
    FROM account_payments WHERE split = 'train' AND amount IS NOT NULL AND label_fraud IS NOT NULL
), bins AS (
    SELECT label_fraud, IF(min(cents) = max(cents), 50, 0) AS margin, min(cents) - margin AS low,
           max(cents) + margin - low AS width, unnest(range(60))::INTEGER AS bin_no
    FROM amounts GROUP BY label_fraud
)
SELECT label_fraud, bin_no,
       (low + width * bin_no / 60) / 100 AS bin_low, (low + width * (bin_no + 1) / 60) / 100 AS bin_high,
       count(*) FILTER ((cents - low) * 60 >= width * bin_no
                        AND ((cents - low) * 60 < width * (bin_no + 1) OR bin_no = 59)) AS n_payments
FROM bins JOIN amounts USING (label_fraud)
GROUP BY label_fraud, bin_no, low, width
