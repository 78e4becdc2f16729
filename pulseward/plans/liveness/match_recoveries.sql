-- uses: locks, beats
WITH takeovers AS (
    SELECT lock_seq, cluster_id, holder, ts AS promoted_at
    FROM locks
    QUALIFY holder IS NOT NULL
        AND holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY cluster_id ORDER BY ts, lock_seq)
)
SELECT t.*, min(ts) AS recovered_at, (epoch_us(min(ts)) - epoch_us(promoted_at)) / 1e6 AS recovery_s
FROM takeovers AS t
LEFT JOIN beats AS b ON b.cluster_id = t.cluster_id AND consumer_id = 'master' AND ts > promoted_at
GROUP BY 1, 2, 3, 4
