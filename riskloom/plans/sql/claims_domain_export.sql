SELECT DISTINCT transaction_id AS service_event_id, account_id AS claim_id, customer_id AS client_id,
       counterparty_account_id AS provider_id, merchant_category AS provider_category,
       merchant_risk AS provider_risk, device_id AS linkage_signal_id, event_time, amount,
       label_fraud AS integrity_issue_confirmed
FROM payments LEFT JOIN accounts USING (account_id)
