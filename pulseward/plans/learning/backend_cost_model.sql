-- uses: store_runs
WITH observations AS (
    SELECT db, rate, unnest(['cpu', 'mem']) AS metric, unnest([avg_cpu, avg_mem]) AS mean
    FROM store_runs
    WHERE n_samples > 0
)
SELECT db, metric, count(*) AS n_runs,
       CASE WHEN count(DISTINCT rate) > 1 THEN covar_pop(mean, rate) / var_pop(rate) END AS slope,
       avg(mean) - slope * avg(rate) AS intercept, intercept + slope * 1000 AS at_1000
FROM observations
GROUP BY db, metric
