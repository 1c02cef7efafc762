-- uses: account_payments
WITH moves AS (
    SELECT account_id AS payer, counterparty_account_id AS payee, event_time, amount::DECIMAL(18, 2) AS amount
    FROM account_payments WHERE amount > 0 AND account_id <> counterparty_account_id
), received AS (
    SELECT *, EXISTS (
        SELECT 1 FROM moves o
        WHERE o.payer = i.payee AND o.payee <> i.payer AND o.amount BETWEEN 0.8 * i.amount AND i.amount
          AND o.event_time > i.event_time AND o.event_time <= i.event_time + INTERVAL 24 HOUR
    ) AS passed
    FROM moves i
)
SELECT payee AS account_id, count(*) AS n_received, count(*) FILTER (passed) AS n_passed_on,
       (sum(amount) FILTER (passed))::DOUBLE AS amount_passed_on,
       count(DISTINCT payer) FILTER (passed) AS n_senders,
       n_passed_on / n_received AS pass_through_rate
FROM received GROUP BY payee HAVING n_passed_on > 0
