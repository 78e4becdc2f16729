-- uses: beats, clusters
WITH observed AS (
    SELECT *, TIMESTAMP '2025-06-05 12:00:00' AS as_of FROM clusters WHERE started_at < as_of
),
covers AS (
    SELECT cluster_id, consumer_id, greatest(ts, started_at) AS since, least(ts + INTERVAL 10 SECOND, as_of) AS ends,
           least(ends, lead(ts) OVER (PARTITION BY cluster_id, consumer_id ORDER BY ts)) AS own_until,
           least(ends, lead(ts) OVER (PARTITION BY cluster_id ORDER BY ts)) AS any_until
    FROM beats JOIN observed USING (cluster_id)
)
SELECT cluster_id, (epoch_us(as_of) - epoch_us(started_at)) / 1e6 AS observed_s,
       sum(if(consumer_id = 'master' AND own_until > since, epoch_us(own_until) - epoch_us(since), 0)) / 1e6
           AS master_up_s,
       sum(if(any_until > since, epoch_us(any_until) - epoch_us(since), 0)) / 1e6 AS any_up_s,
       master_up_s / observed_s AS master_share, any_up_s / observed_s AS any_share
FROM observed LEFT JOIN covers USING (cluster_id)
GROUP BY cluster_id, started_at, as_of
