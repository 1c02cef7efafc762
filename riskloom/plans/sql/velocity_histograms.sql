-- Values are held in ten-thousandths, where the interpolated 99th percentile is an integer.
-- uses: velocity_features
WITH measured AS (
    SELECT feature, round(value * 100)::BIGINT * 100 AS scaled
    FROM (UNPIVOT velocity_features ON COLUMNS(* EXCLUDE (transaction_id, account_id)) INTO NAME feature VALUE value)
), bins AS (
    SELECT feature, round(quantile_cont(scaled, 0.99))::BIGINT AS cap, IF(min(scaled) = cap, 5000, 0) AS margin,
           min(scaled) - margin AS low, cap + margin - low AS width, unnest(range(30))::INTEGER AS bin_no
    FROM measured GROUP BY feature
)
SELECT feature, bin_no,
       (low + width * bin_no / 30) / 10000 AS bin_low, (low + width * (bin_no + 1) / 30) / 10000 AS bin_high,
       count(*) FILTER ((least(scaled, cap) - low) * 30 >= width * bin_no
                        AND ((least(scaled, cap) - low) * 30 < width * (bin_no + 1) OR bin_no = 29)) AS n_payments
FROM bins JOIN measured USING (feature)
GROUP BY feature, bin_no, low, width
