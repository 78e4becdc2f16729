-- uses: clusters, beats, locks, probe_verdicts
WITH roster AS (SELECT cluster_id, unnest(['master', 'standby1', 'standby2']) AS consumer_id FROM clusters),
seen AS (
    SELECT cluster_id, consumer_id, max(ts) AS last_seen
    FROM beats WHERE ts <= TIMESTAMP '2025-06-05 12:00:00' GROUP BY ALL
),
holders AS (
    SELECT cluster_id, last(holder ORDER BY ts, lock_seq) AS holder
    FROM locks WHERE ts <= TIMESTAMP '2025-06-05 12:00:00' GROUP BY ALL
),
ports AS (
    SELECT *, starts_with(service_name, 'influxdb') AS is_store
    FROM probe_verdicts JOIN clusters USING (cluster_id)
    WHERE probe_kind = 'port' AND ts <= TIMESTAMP '2025-06-05 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY cluster_id, service_name ORDER BY ts DESC, probe_id DESC) = 1
)
SELECT cluster_id, 'consumer' AS section, 'consumer_' || consumer_id AS name,
       if(consumer_id = coalesce(holder, 'master'), 'master', 'standby') AS role, last_seen,
       if(last_seen >= TIMESTAMP '2025-06-05 11:59:50', 'active', 'down') AS status
FROM roster LEFT JOIN seen USING (cluster_id, consumer_id) LEFT JOIN holders USING (cluster_id)
UNION ALL
SELECT cluster_id, if(is_store, 'store', 'container'), service_name, NULL, ts,
       if(is_store, if(reachable, 'OK', 'DOWN'), status)
FROM ports
