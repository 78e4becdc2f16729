-- The throughput of each run with at least two writes.
-- uses: writes
SELECT file_path, db, rate, count(*) AS written, sum(gap_us) / 1e6 AS duration_s,
       if(duration_s = 0, 0, written / duration_s) AS writes_per_sec, avg(gap_us) / 1e3 AS avg_gap_ms
FROM writes
GROUP BY file_path, db, rate
HAVING written >= 2
