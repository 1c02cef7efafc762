-- uses: scores_by_split as drift_values, stability
SELECT name AS score_name, psi, drift_flag, n_out_of_range FROM stability
