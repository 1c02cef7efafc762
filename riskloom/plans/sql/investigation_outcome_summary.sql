-- uses: case_states
SELECT review_outcome, count(*) AS n_cases,
       coalesce(sum(confirmed_loss), 0) AS total_loss, coalesce(sum(recovery_amount), 0) AS total_recovery,
       avg(confirmed_loss) AS mean_loss, avg(recovery_amount) AS mean_recovery,
       total_recovery / nullif(total_loss, 0) AS recovery_rate
FROM case_states GROUP BY review_outcome
