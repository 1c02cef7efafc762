-- uses: decided_payments
WITH scored AS (SELECT * FROM decided_payments WHERE fraud_score IS NOT NULL), training AS (
    SELECT fraud_score, count(*) OVER (ORDER BY fraud_score DESC) AS at_or_above FROM scored WHERE split = 'train'
), capacities AS (
    SELECT capacity_percent, (SELECT count(*) FROM training) * capacity_percent // 100 AS capacity
    FROM unnest([1, 2, 5, 10, 20]) AS levels(capacity_percent)
), thresholds AS (
    SELECT *, (SELECT min(fraud_score) FROM training WHERE at_or_above <= capacity) AS threshold FROM capacities
)
SELECT capacity_percent, capacity, threshold,
       count(*) FILTER (split = 'train' AND fraud_score >= threshold) AS train_alerts,
       count(*) FILTER (split = 'holdout' AND fraud_score >= threshold) AS holdout_alerts,
       coalesce(avg(label_fraud) FILTER (split = 'holdout' AND fraud_score >= threshold), 0) AS holdout_precision,
       coalesce(avg(IF(fraud_score >= threshold, 1, 0))
           FILTER (split = 'holdout' AND label_fraud = 1), 0) AS holdout_recall
FROM thresholds LEFT JOIN scored ON true
GROUP BY capacity_percent, capacity, threshold
