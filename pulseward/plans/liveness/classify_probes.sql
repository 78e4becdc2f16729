-- uses: probe_verdicts
SELECT probe_id, cluster_id, service_name, ts, status FROM probe_verdicts
