-- Rule results within each scope.
-- uses: scoped_windows
SELECT *,
       IF(amount >= 2200 AND device_seen_before = 0, 1, 0) AS rule_high_amount_new_device,
       IF(txn_count_1h >= 6, 1, 0) AS rule_rapid_activity,
       IF(num_linked_accounts >= 3, 1, 0) AS rule_device_fanout,
       IF(geo_seen_before = 0, 1, 0) AS rule_geo_novelty,
       rule_high_amount_new_device + rule_rapid_activity + rule_device_fanout + rule_geo_novelty AS rule_score,
       IF(rule_score = 0, 'MODEL_ONLY', concat_ws('|',
           IF(rule_high_amount_new_device = 1, 'HIGH_AMOUNT_NEW_DEVICE', NULL),
           IF(rule_rapid_activity = 1, 'RAPID_ACTIVITY', NULL),
           IF(rule_device_fanout = 1, 'DEVICE_FANOUT', NULL),
           IF(rule_geo_novelty = 1, 'GEO_NOVELTY', NULL))) AS reason_codes
FROM scoped_windows
