-- uses: payment_feed_ingest
WITH held AS (SELECT DISTINCT * FROM payments), winners AS (
    SELECT *, min(landed_at) OVER (PARTITION BY transaction_id) AS first_landed_at
    FROM payment_feed_ingest JOIN payment_feed USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT transaction_id, account_id, event_time, amount, merchant_category, label_fraud, label_ato, received_at,
       merge_result, line_id
FROM (
    SELECT *, 'kept' AS merge_result FROM held ANTI JOIN winners USING (transaction_id)
    UNION ALL BY NAME
    SELECT winners.*, coalesce(held.received_at, first_landed_at) AS received_at,
           IF(held.received_at IS NULL, 'inserted', 'replaced') AS merge_result
    FROM winners LEFT JOIN held USING (transaction_id)
)
