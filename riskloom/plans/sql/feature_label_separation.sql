-- uses: feature_values
SELECT feature, count(value) AS n_values,
       avg(value) FILTER (label_fraud = 1) AS fraud_mean, avg(value) FILTER (label_fraud = 0) AS legit_mean,
       fraud_mean / IF(legit_mean < 0.01, 0.01, legit_mean) AS mean_ratio,
       IF(min(value) < max(value), nullif(corr(value, label_fraud), 'NaN'), NULL) AS correlation
FROM feature_values WHERE split = 'train' AND label_fraud IS NOT NULL
GROUP BY feature
