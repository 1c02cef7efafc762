-- uses: decided_payments
WITH monthly AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, model_version, recommended_action,
           fraud_score AS score, IF(fraud_score IS NULL, NULL, label_fraud) AS outcome
    FROM decided_payments
), ranked AS (
    SELECT *, (rank() OVER (peers ORDER BY score) + count(*) OVER (peers ORDER BY score)) / 2 AS mid_rank,
           avg(outcome) OVER (peers ORDER BY score DESC) AS precision_here
    FROM monthly WINDOW peers AS (PARTITION BY month_start, model_version, outcome IS NULL)
)
SELECT month_start, model_version, count(*) AS n_scored, count(*) FILTER (recommended_action <> 'approve') AS n_alerts,
       count(outcome) AS n_labelled, count(*) FILTER (outcome = 1) AS n_positive,
       (avg(mid_rank) FILTER (outcome = 1) - (n_positive + 1) / 2) / nullif(n_labelled - n_positive, 0) AS roc_auc,
       IF(n_positive < n_labelled, avg(precision_here) FILTER (outcome = 1), NULL) AS pr_auc,
       coalesce(avg(outcome) FILTER (score >= 0.25), 0) AS "precision",
       coalesce(avg(IF(score >= 0.25, 1, 0)) FILTER (outcome = 1), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM ranked GROUP BY month_start, model_version
