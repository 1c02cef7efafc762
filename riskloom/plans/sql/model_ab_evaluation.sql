-- uses: account_payments
WITH trial AS (
    SELECT score_name, model_version, score, label_fraud
    FROM (UNPIVOT (SELECT DISTINCT * FROM score_log) ON logit_score, hgb_score INTO NAME score_name VALUE score)
    JOIN account_payments USING (transaction_id)
    WHERE event_time >= TIMESTAMP '2025-07-01' AND label_fraud IS NOT NULL
), placed AS (
    -- A row's mid-rank in its arm, less that in its own class, counts the other class's lower scores.
    SELECT *, (rank() OVER arm + count(*) OVER arm - rank() OVER own_class - count(*) OVER own_class) / 2 / nullif(
        count(*) OVER (PARTITION BY score_name, model_version)
        - count(*) OVER (PARTITION BY score_name, model_version, label_fraud), 0
    ) AS share_below
    FROM trial
    WINDOW arm AS (PARTITION BY score_name, model_version ORDER BY score),
           own_class AS (PARTITION BY score_name, model_version, label_fraud ORDER BY score)
), arms AS (
    SELECT score_name, model_version, count(*) AS n_labelled, count(*) FILTER (label_fraud = 1) AS n_positive,
           IF(n_positive BETWEEN 2 AND n_labelled - 2, avg(share_below) FILTER (label_fraud = 1), NULL) AS roc_auc,
           sqrt(var_samp(share_below) FILTER (label_fraud = 1) / n_positive
                + var_samp(share_below) FILTER (label_fraud = 0) / (n_labelled - n_positive)) AS auc_std_error
    FROM placed
    GROUP BY score_name, model_version
), compared AS (
    SELECT arms.*,
           (arms.roc_auc - champion.roc_auc)
           / nullif(sqrt(arms.auc_std_error ** 2 + champion.auc_std_error ** 2), 0) AS z_score
    FROM arms
    LEFT JOIN arms AS champion
        ON champion.score_name = arms.score_name AND champion.model_version = 'm1' AND arms.model_version != 'm1'
)
SELECT *, CASE WHEN model_version = 'm1' THEN 'champion' WHEN z_score > 1.96 THEN 'better'
               WHEN z_score < -1.96 THEN 'worse' ELSE 'undecided' END AS verdict
FROM compared
