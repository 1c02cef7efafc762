-- uses: logged_scores
SELECT DISTINCT score_name, score AS threshold,
       count(*) FILTER (outcome = 1) OVER downwards AS true_positives,
       count(*) FILTER (outcome = 0) OVER downwards AS false_positives,
       true_positives / nullif(sum(outcome) OVER (PARTITION BY score_name), 0) AS recall,
       false_positives / nullif(sum(1 - outcome) OVER (PARTITION BY score_name), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS "precision"
FROM logged_scores WHERE split = 'holdout' AND score_name <> 'ato_score'
WINDOW downwards AS (PARTITION BY score_name ORDER BY score DESC)
