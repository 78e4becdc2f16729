-- uses: probe_verdicts
WITH latest AS (
    SELECT * FROM probe_verdicts
    WHERE probe_kind IN ('json', 'text', 'listing') AND ts <= TIMESTAMP '2025-06-05 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY cluster_id, service_name, probe_kind ORDER BY ts DESC, probe_id DESC) = 1
)
SELECT cluster_id, count(*) AS n_checks, count(*) FILTER (status = 'healthy') AS n_healthy,
       n_checks = n_healthy AS all_healthy,
       coalesce(string_agg(DISTINCT service_name, ', ' ORDER BY service_name) FILTER (status <> 'healthy'), '')
           AS failing
FROM latest
GROUP BY cluster_id
