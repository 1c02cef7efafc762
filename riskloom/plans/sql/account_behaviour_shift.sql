-- uses: account_payments
WITH dated AS (
    SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM account_payments
), months AS (
    SELECT account_id, month_start, count(*) AS n_payments, sum(round(greatest(amount, 0) * 100)) / 100 AS spend
    FROM dated
    GROUP BY account_id, month_start
), traits AS (
    FROM dated UNPIVOT INCLUDE NULLS (trait FOR dimension IN (merchant_category, channel, geo_hash))
), tallies AS (
    SELECT months.account_id, months.month_start, dimension, trait,
           count(*) FILTER (traits.month_start = months.month_start) AS n_now,
           count(*) FILTER (traits.month_start < months.month_start) AS n_earlier
    FROM months JOIN traits ON traits.account_id = months.account_id AND traits.month_start <= months.month_start
    GROUP BY months.account_id, months.month_start, dimension, trait
), differences AS (
    SELECT *, abs(n_now / sum(n_now) OVER mix - n_earlier / nullif(sum(n_earlier) OVER mix, 0)) AS difference
    FROM tallies
    WINDOW mix AS (PARTITION BY account_id, month_start, dimension)
), shifts AS (
    SELECT account_id, month_start,
           sum(difference) FILTER (dimension = 'merchant_category') / 2 AS category_shift,
           sum(difference) FILTER (dimension = 'channel') / 2 AS channel_shift,
           sum(difference) FILTER (dimension = 'geo_hash') / 2 AS geo_shift
    FROM differences
    GROUP BY account_id, month_start
)
SELECT account_id, month_start, n_payments, spend,
       spend / (1 + avg(spend) OVER (
           PARTITION BY account_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) AS own_spend_ratio,
       category_shift, channel_shift, geo_shift,
       IF(customer_segment IS NULL, NULL, spend / (1 + median(spend) OVER (PARTITION BY month_start, customer_segment)))
           AS peer_spend_ratio
FROM months JOIN shifts USING (account_id, month_start)
LEFT JOIN accounts USING (account_id) LEFT JOIN customers USING (customer_id)
