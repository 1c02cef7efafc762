-- uses: feature_values
WITH clipped AS (
    SELECT feature, label_fraud,
           CASE feature WHEN 'amount_z' THEN greatest(least(value, 5), -5)
                        WHEN 'peer_amount_ratio' THEN greatest(least(value, 5), 0)
                        ELSE least(value, quantile_cont(value, 0.99) OVER (PARTITION BY feature, label_fraud))
           END AS shown
    FROM feature_values
    WHERE split = 'train' AND value IS NOT NULL AND label_fraud IS NOT NULL
      AND (feature IN ('amount_z', 'peer_amount_ratio') OR feature LIKE 'graph%')
), ranges AS (
    SELECT feature, label_fraud, IF(min(shown) = max(shown), 0.5, 0) AS margin, min(shown) - margin AS low,
           (max(shown) + margin - low) / 30 AS width, unnest(range(30))::INTEGER AS bin_no
    FROM clipped GROUP BY feature, label_fraud
)
SELECT feature, label_fraud, bin_no, low + width * bin_no AS bin_low, low + width * (bin_no + 1) AS bin_high,
       count(*) AS n_payments
FROM clipped JOIN ranges USING (feature, label_fraud)
WHERE shown >= bin_low - 1e-12 AND (shown < bin_high - 1e-12 OR bin_no = 29)
GROUP BY feature, label_fraud, bin_no, low, width
