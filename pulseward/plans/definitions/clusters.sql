-- The consumer clusters with their defaults filled in.
SELECT cluster_id, started_at AT TIME ZONE 'UTC' AS started_at,
       coalesce(profile_name, 'live') AS profile_name, coalesce(lower(active_db), 'influxdb') AS active_db
FROM consumer_clusters
