-- uses: interruptions, locks
WITH taken AS (
    SELECT o.cluster_id, last_seen, resumed_at, holder, ts AS promoted_at, lock_seq
    FROM interruptions AS o
    LEFT JOIN locks AS l ON l.cluster_id = o.cluster_id AND holder IS NOT NULL AND ts > last_seen AND ts <= ended_at
    QUALIFY row_number() OVER (PARTITION BY o.cluster_id, last_seen ORDER BY ts, lock_seq) = 1
)
SELECT * EXCLUDE (lock_seq), (epoch_us(promoted_at) - epoch_us(last_seen)) / 1e6 AS takeover_s,
       (SELECT min(ts) FROM locks AS l
        WHERE l.cluster_id = t.cluster_id AND l.holder IS NULL AND ts <= TIMESTAMP '2025-06-05 12:00:00'
          AND (ts > promoted_at OR (ts = promoted_at AND l.lock_seq > t.lock_seq))) AS released_at
FROM taken AS t
