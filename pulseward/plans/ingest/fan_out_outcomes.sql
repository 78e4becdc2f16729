-- uses: live_writes
SELECT cluster_id, target_name, count(*) FILTER (NOT failed) AS ok_rows, count(*) FILTER (failed) AS failed_rows
FROM live_writes
GROUP BY ALL
