-- uses: valid_messages
WITH lagged AS (
    SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e3 AS lag_ms,
           max(ts) OVER (PARTITION BY bed_number ORDER BY seq) > ts AS out_of_order
    FROM valid_messages
)
SELECT cluster_id, date_trunc('minute', received_at) AS minute_start, count(*) AS n,
       avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms > 60000) AS n_late, count(*) FILTER (out_of_order) AS n_out_of_order
FROM lagged
GROUP BY ALL
