-- uses: samples, write_runs
WITH files AS (
    SELECT db, rate, count(*) AS n_files FROM run_files WHERE family IN ('global', 'per_message', 'writes') GROUP BY ALL
),
costs AS (
    SELECT db, rate,
           avg(cpu_pct) FILTER (family = 'global') AS store_cpu, avg(mem_mb) FILTER (family = 'global') AS store_mem,
           max(mem_mb) FILTER (family = 'global') AS store_peak_mem,
           avg(cpu_pct) FILTER (family = 'per_message' AND NOT is_first) AS producer_cpu
    FROM samples
    GROUP BY ALL
),
throughput AS (
    SELECT db, rate, if(sum(duration_s) = 0, 0, sum(written) / sum(duration_s)) AS writes_per_sec
    FROM write_runs
    GROUP BY ALL
)
SELECT * FROM files LEFT JOIN costs USING (db, rate) LEFT JOIN throughput USING (db, rate)
