-- The sender's resource use in each run with at least two samples.
-- uses: samples
SELECT file_path, db, rate,
       max(cpu_pct) FILTER (is_first) AS first_cpu, max(mem_mb) FILTER (is_first) AS first_mem,
       avg(cpu_pct) FILTER (NOT is_first) AS avg_cpu, max(cpu_pct) FILTER (NOT is_first) AS max_cpu,
       avg(mem_mb) FILTER (NOT is_first) AS avg_mem, max(mem_mb) FILTER (NOT is_first) AS max_mem,
       count(*) AS logged
FROM samples
WHERE family = 'per_message'
GROUP BY ALL
HAVING logged >= 2
