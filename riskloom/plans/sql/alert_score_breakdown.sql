-- uses: decided_payments
SELECT transaction_id, recommended_action, fraud_score,
       0.40 * hgb_score AS hgb_part, 0.25 * logit_score AS logit_part,
       0.20 * anomaly_score_norm AS anomaly_part, 0.15 * (rule_score / 4) AS rule_part,
       concat_ws('; ',
           IF(rule_high_amount_new_device = 1, 'large amount from a device not seen before', NULL),
           IF(rule_rapid_activity = 1, 'many payments within an hour', NULL),
           IF(rule_device_fanout = 1, 'device shared by several accounts', NULL),
           IF(rule_geo_novelty = 1, 'place not seen before', NULL),
           IF(rule_score = 0, 'flagged by the models alone', NULL)) AS reasons
FROM decided_payments WHERE recommended_action <> 'approve'
