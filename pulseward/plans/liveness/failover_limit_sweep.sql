-- uses: beats, clusters
WITH pauses AS (
    SELECT cluster_id, lead(ts) OVER (PARTITION BY cluster_id ORDER BY ts) AS resumed_at,
           (epoch_us(coalesce(resumed_at, TIMESTAMP '2025-06-05 12:00:00')) - epoch_us(ts)) / 1e6 AS pause_s
    FROM beats JOIN clusters USING (cluster_id)
    WHERE consumer_id = 'master' AND ts BETWEEN started_at AND TIMESTAMP '2025-06-05 12:00:00'
)
SELECT cluster_id, limit_s, count(*) FILTER (pause_s > limit_s) AS takeovers,
       count(resumed_at) FILTER (pause_s > limit_s AND pause_s <= limit_s + 10) AS false_alarms,
       sum(least(coalesce(pause_s, 0), limit_s)) AS waited_s
FROM (SELECT cluster_id, unnest([5, 10, 15, 30, 60]) AS limit_s FROM clusters)
LEFT JOIN (SELECT * FROM pauses WHERE pause_s > 5) USING (cluster_id)
GROUP BY ALL
