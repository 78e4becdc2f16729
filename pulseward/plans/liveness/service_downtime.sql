-- uses: probe_verdicts
WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'active') OVER from_here AS ups_left,
           min(ts) FILTER (status = 'active') OVER from_here AS up_at
    FROM probe_verdicts
    WHERE probe_kind = 'port'
    WINDOW from_here AS (PARTITION BY cluster_id, service_name ORDER BY ts DESC, probe_id DESC)
)
SELECT first(probe_id ORDER BY ts, probe_id) AS first_probe_id, cluster_id, service_name, min(ts) AS down_from,
       up_at, count(*) AS n_probes, (epoch_us(up_at) - epoch_us(down_from)) / 1e6 AS down_s
FROM ordered
WHERE status = 'error'
GROUP BY cluster_id, service_name, ups_left, up_at
