-- Whether a service's port is up from each probe on.
SELECT cluster_id, service_name, ts AT TIME ZONE 'UTC' AS since,
       arg_max(coalesce(reachable, false), probe_id) AS up
FROM service_probes
WHERE probe_kind = 'port'
GROUP BY ALL
