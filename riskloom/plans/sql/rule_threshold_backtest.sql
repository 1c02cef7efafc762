-- uses: scoped_windows
WITH candidates AS (
    SELECT 'HIGH_AMOUNT_NEW_DEVICE' AS rule_code, unnest(generate_series(1000, 4000, 200)) AS threshold
    UNION ALL SELECT 'RAPID_ACTIVITY', unnest(generate_series(2, 12))
    UNION ALL SELECT 'DEVICE_FANOUT', unnest(generate_series(2, 6))
), tested AS (
    SELECT rule_code, threshold, label_fraud,
           CASE rule_code WHEN 'RAPID_ACTIVITY' THEN txn_count_1h >= threshold
                          WHEN 'DEVICE_FANOUT' THEN num_linked_accounts >= threshold
                          ELSE amount >= threshold AND device_seen_before = 0 END AS hit
    FROM candidates LEFT JOIN scoped_windows ON scope = 'all'
)
SELECT rule_code, threshold::INTEGER AS threshold, count(*) FILTER (hit) AS n_hits,
       count(label_fraud) FILTER (hit) AS n_labelled_hits, count(*) FILTER (hit AND label_fraud = 1) AS n_fraud_hits,
       coalesce(avg(label_fraud) FILTER (hit), 0) AS "precision",
       coalesce(avg(IF(hit, 1, 0)) FILTER (label_fraud = 1), 0) AS recall
FROM tested GROUP BY rule_code, threshold
