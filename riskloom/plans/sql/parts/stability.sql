-- PSI of each period against the period 'baseline', over the step `drift_values (name, period, value)`.
WITH sorted AS (
    SELECT name, list(value ORDER BY value) AS ascending, count(*) AS n
    FROM drift_values WHERE period = 'baseline' AND value IS NOT NULL GROUP BY name
), deciles AS (
    SELECT name, ascending[k * (n - 1) // 10 + 1] AS below, ascending[(k * (n - 1) + 9) // 10 + 1] AS above,
           below + (above - below) * (k * (n - 1) % 10 / 10) AS cut
    FROM sorted, range(11) AS steps(k)
), cuts AS (
    SELECT name, list(DISTINCT cut ORDER BY cut) AS cuts FROM deciles GROUP BY name
), binned AS (
    SELECT name, period, value, len(cuts) - 1 AS n_bins,
           CASE WHEN value BETWEEN cuts[1] AND cuts[-1]
                THEN greatest(len(list_filter(cuts, lambda cut: cut < value)), 1) END AS bin
    FROM drift_values LEFT JOIN cuts USING (name)
), shares AS (
    SELECT name, period, n_bins, k, count(value) AS n_values, count(value) - count(bin) AS n_out_of_range,
           count(*) FILTER (bin = k) / nullif(count(bin), 0) + 1e-6 AS portion
    FROM binned, range(1, 11) AS bins(k) GROUP BY name, period, n_bins, k
)
SELECT name, a.period, a.n_values,
       IF(a.n_bins < 2, 0, coalesce(sum((a.portion - e.portion) * ln(a.portion / e.portion)), 0)) AS psi,
       psi >= 0.20 AS drift_flag,
       a.n_out_of_range
FROM shares a LEFT JOIN (SELECT * FROM shares WHERE period = 'baseline') e USING (name, k)
WHERE a.period <> 'baseline'
GROUP BY name, a.period, a.n_values, a.n_bins, a.n_out_of_range
