-- The store's resource use in each run.
-- uses: samples
SELECT file_path, f.db, f.rate, count(ts) AS n_samples,
       avg(cpu_pct) AS avg_cpu, max(cpu_pct) AS max_cpu, avg(mem_mb) AS avg_mem, max(mem_mb) AS max_mem
FROM run_files AS f LEFT JOIN samples USING (file_path)
WHERE f.family = 'global'
GROUP BY ALL
