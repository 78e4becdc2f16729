-- uses: silences
SELECT cluster_id, rule AS event_name, detected_at AS event_ts FROM silences
UNION ALL
SELECT cluster_id, 'recovered', resumed_at FROM silences WHERE rule = 'master_silent' AND resumed_at IS NOT NULL
