-- Distinct alerts that were raised on payments.
SELECT DISTINCT *, entity_id AS transaction_id FROM alerts WHERE entity_type = 'transaction'
