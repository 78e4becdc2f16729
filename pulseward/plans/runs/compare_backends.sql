-- uses: store_runs, sender_runs, write_runs
WITH metrics (file_path, db, rate, metric, metric_value) AS (
    SELECT file_path, db, rate, unnest(['store_cpu', 'store_mem']), unnest([avg_cpu, avg_mem]) FROM store_runs
    UNION ALL
    SELECT file_path, db, rate, unnest(['producer_cpu', 'producer_mem']), unnest([avg_cpu, avg_mem]) FROM sender_runs
    UNION ALL
    SELECT file_path, db, rate, unnest(['writes_per_sec', 'avg_gap_ms']), unnest([writes_per_sec, avg_gap_ms])
    FROM write_runs
)
SELECT metric, db, row_number() OVER (PARTITION BY metric, db ORDER BY rate, file_path) AS point_no,
       rate, file_path, metric_value
FROM metrics
