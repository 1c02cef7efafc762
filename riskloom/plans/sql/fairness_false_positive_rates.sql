-- uses: segmented_decisions
SELECT split, segment_name, segment_value, count(*) FILTER (fraud_score >= 0.25) AS false_positive_count,
       count(*) AS total_negatives, false_positive_count / total_negatives AS false_positive_rate
FROM segmented_decisions WHERE label_fraud = 0
GROUP BY split, segment_name, segment_value
