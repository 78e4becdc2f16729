-- uses: silences
SELECT cluster_id, if(last_seen IS NULL, 'startup', 'lag') AS kind, last_seen, detected_at, resumed_at
FROM silences
WHERE rule = 'master_silent'
