-- uses: scoped_rules
SELECT transaction_id, account_id, rule_high_amount_new_device, rule_rapid_activity, rule_device_fanout,
       rule_geo_novelty, rule_score, reason_codes
FROM scoped_rules WHERE scope = 'all'
