SELECT DISTINCT transaction_id,
       CASE merchant_category
           WHEN 'grocery' THEN 0.10 WHEN 'retail' THEN 0.20 WHEN 'travel' THEN 0.35
           WHEN 'electronics' THEN 0.40 WHEN 'cash_transfer' THEN 0.75 WHEN 'crypto' THEN 0.80
       END::DOUBLE AS list_merchant_risk,
       CASE channel
           WHEN 'card_present' THEN 0.10 WHEN 'mobile_app' THEN 0.25
           WHEN 'ecommerce' THEN 0.45 WHEN 'bank_transfer' THEN 0.55
       END::DOUBLE AS list_channel_risk,
       d.risk_score_external AS rated_device_risk, d.num_linked_accounts AS rated_linked_accounts,
       d.last_seen AS rated_on
FROM payments
LEFT JOIN (SELECT * FROM devices QUALIFY last_seen = max(last_seen) OVER (PARTITION BY device_id)) d USING (device_id)
