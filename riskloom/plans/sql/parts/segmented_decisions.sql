-- Each decided payment once per protected column in which its customer has a value.
-- uses: decided_payments
UNPIVOT (
    SELECT d.*, age_band, customer_segment
    FROM decided_payments d JOIN accounts USING (account_id) JOIN customers USING (customer_id)
) ON age_band, customer_segment INTO NAME segment_name VALUE segment_value
