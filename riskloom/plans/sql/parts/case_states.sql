-- The latest update of every case.
SELECT * FROM investigations QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
