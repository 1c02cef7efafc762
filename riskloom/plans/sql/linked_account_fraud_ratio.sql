-- uses: fraud_status, device_pairs
SELECT own.account_id, count(other_id) AS n_linked, count(*) FILTER (other.is_fraud = 1) AS n_linked_fraud,
       coalesce(avg(other.is_fraud), 0) AS linked_fraud_ratio
FROM fraud_status own
LEFT JOIN device_pairs USING (account_id)
LEFT JOIN fraud_status other ON other.account_id = other_id
GROUP BY own.account_id
