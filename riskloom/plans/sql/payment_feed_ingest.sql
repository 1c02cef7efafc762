WITH split_lines AS (
    SELECT line_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){21}') AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           ) AS f
    FROM payment_feed WHERE line_no > 1
), checked AS (
    SELECT line_id, f, well_formed,
           list_transform(f, lambda field, i: field IS NULL OR coalesce(CASE
               WHEN i IN (5, 8, 12) THEN true
               WHEN i = 3 THEN strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field
               WHEN i IN (1, 2, 7, 10)
                   THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN i IN (4, 6, 9, 11, 13, 18)
                   THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(field AS DOUBLE))
               ELSE regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
           END, false)) AS fits
    FROM split_lines
), judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN list_contains(fits, false) THEN 'bad_value'
                WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL THEN 'missing_key' ELSE 'ok' END AS status,
           IF(status = 'ok', f, NULL) AS v
    FROM checked
)
SELECT line_id, status,
       v[1]::BIGINT AS transaction_id, v[2]::BIGINT AS account_id, v[3]::TIMESTAMP AS event_time,
       v[4]::DOUBLE AS amount, v[5] AS merchant_category, v[6]::DOUBLE AS merchant_risk,
       v[7]::BIGINT AS counterparty_account_id, v[8] AS channel, v[9]::DOUBLE AS channel_risk,
       v[10]::BIGINT AS device_id, v[11]::DOUBLE AS device_risk, v[12] AS geo_hash,
       v[13]::DOUBLE AS geo_distance_score, v[14]::INTEGER AS device_seen_before, v[15]::INTEGER AS geo_seen_before,
       v[16]::INTEGER AS failed_logins_24h, v[17]::INTEGER AS new_payee_recent,
       v[18]::DOUBLE AS shared_counterparty_risk, v[19]::INTEGER AS num_linked_accounts,
       v[20]::INTEGER AS label_fraud, v[21]::INTEGER AS label_ato
FROM judged
