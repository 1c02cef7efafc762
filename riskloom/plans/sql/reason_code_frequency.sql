-- uses: scoped_rules
SELECT split, reason_code, count(*) AS n_payments, count(*) FILTER (reason_code = reason_codes) AS n_sole_reason,
       count(*) FILTER (label_fraud = 1) AS n_fraud, avg(label_fraud) AS fraud_rate
FROM (SELECT *, unnest(string_split(reason_codes, '|')) AS reason_code FROM scoped_rules WHERE scope = 'all')
GROUP BY split, reason_code
