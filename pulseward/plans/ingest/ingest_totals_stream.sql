-- uses: decoded_messages, live_writes
WITH events AS (
    SELECT cluster_id, received_at, reject_reason IS NULL AS valid FROM decoded_messages
    UNION ALL
    SELECT cluster_id, received_at, false FROM live_writes WHERE failed
),
minutes AS (
    SELECT cluster_id, date_trunc('minute', received_at) AS minute_start,
           count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_failed
    FROM events
    GROUP BY ALL
)
SELECT cluster_id, minute_start, sum(n_valid) OVER so_far::BIGINT AS received, received AS processed,
       sum(n_failed) OVER so_far::BIGINT AS failed
FROM minutes
WINDOW so_far AS (PARTITION BY cluster_id ORDER BY minute_start)
