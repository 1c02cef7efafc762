-- ROC-AUC from the positives' mean rank; average precision as the mean precision at each positive.
-- uses: logged_scores
WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           avg(outcome) OVER (PARTITION BY split, score_name ORDER BY score DESC) AS precision_here
    FROM logged_scores WINDOW upwards AS (PARTITION BY split, score_name ORDER BY score)
)
SELECT split, score_name, count(*) AS n_labelled, count(*) FILTER (outcome = 1) AS n_positive,
       (avg(mid_rank) FILTER (outcome = 1) - (n_positive + 1) / 2) / nullif(n_labelled - n_positive, 0) AS roc_auc,
       IF(n_positive < n_labelled, avg(precision_here) FILTER (outcome = 1), NULL) AS pr_auc,
       coalesce(avg(outcome) FILTER (score >= 0.25), 0) AS "precision",
       coalesce(avg(IF(score >= 0.25, 1, 0)) FILTER (outcome = 1), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM ranked GROUP BY split, score_name
