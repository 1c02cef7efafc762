-- uses: account_payments
WITH charges AS (
    SELECT *, median(amount) OVER (PARTITION BY merchant_category) AS peer_median
    FROM account_payments
    WHERE amount > 0 AND counterparty_account_id IS NOT NULL AND merchant_category IS NOT NULL
)
SELECT counterparty_account_id, merchant_category, count(*) AS n_payments, count(DISTINCT account_id) AS n_payers,
       median(round(amount * 100)) / 100 AS median_amount, peer_median,
       median_amount / (peer_median + 1) AS peer_ratio,
       rank() OVER (PARTITION BY merchant_category ORDER BY median_amount DESC) AS peer_rank
FROM charges
GROUP BY counterparty_account_id, merchant_category, peer_median HAVING count(*) >= 10
