-- Who holds a cluster's lock from each instant on.
-- uses: locks
SELECT cluster_id, ts AS since, last(holder ORDER BY lock_seq) AS holder FROM locks GROUP BY ALL
