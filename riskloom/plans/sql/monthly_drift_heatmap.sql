-- uses: inputs_by_month as drift_values, stability
SELECT name AS feature, period::DATE AS month_start, n_values, psi, drift_flag, n_out_of_range FROM stability
