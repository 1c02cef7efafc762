-- The feature table with one row per payment and model feature.
-- uses: feature_store_build
SELECT * FROM (
    SELECT split, label_fraud, COLUMNS(* EXCLUDE (
        transaction_id, account_id, event_time, split, customer_segment, age_band, label_fraud, label_ato
    ))::DOUBLE
    FROM feature_store_build
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, label_fraud))))
