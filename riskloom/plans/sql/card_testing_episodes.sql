-- uses: account_payments
WITH probes AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 1 HOUR, true) AS opens_run
    FROM account_payments
    WHERE amount > 0 AND amount < 10
    WINDOW in_order AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
), runs AS (
    SELECT *, sum(opens_run::INT) OVER (PARTITION BY account_id ORDER BY event_time, transaction_id) AS run_no
    FROM probes
), episodes AS (
    SELECT min(transaction_id) FILTER (opens_run) AS episode_id, account_id,
           min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_probes,
           count(*) FILTER (label_fraud = 1) AS n_fraud_probes,
           count(DISTINCT counterparty_account_id) AS n_counterparties
    FROM runs
    GROUP BY account_id, run_no
    HAVING n_probes >= 6
), follow_ups AS (
    SELECT episode_id, count(*) AS n, sum(round(amount * 100)) AS cents
    FROM episodes JOIN account_payments USING (account_id)
    WHERE amount >= 10 AND event_time BETWEEN started_at AND ended_at + INTERVAL 1 HOUR
    GROUP BY episode_id
)
SELECT episodes.*, coalesce(n, 0) AS n_follow_ups, coalesce(cents, 0) / 100 AS follow_up_amount
FROM episodes LEFT JOIN follow_ups USING (episode_id)
