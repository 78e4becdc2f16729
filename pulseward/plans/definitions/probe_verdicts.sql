-- Every probe with its status.
SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts),
       CASE WHEN probe_kind = 'port' THEN if(reachable, 'active', 'error')
            WHEN probe_kind NOT IN ('json', 'text', 'listing') THEN 'unknown'
            WHEN reachable IS NOT TRUE THEN 'unreachable'
            WHEN probe_kind = 'text' THEN if(contains(body_text, 'OK'), 'healthy', 'unhealthy')
            WHEN probe_kind = 'listing' THEN if(contains(body_text, expected_name), 'healthy', 'missing')
            WHEN http_status IS DISTINCT FROM 200 THEN 'unhealthy'
            WHEN try(json_type(body_text)) IS DISTINCT FROM 'OBJECT' THEN 'unreachable'
            WHEN try(body_text ->> 'status') = 'pass' THEN 'healthy'
            ELSE 'unhealthy' END AS status
FROM service_probes
