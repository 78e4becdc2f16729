-- The outages of a master that had been running.
-- uses: silences
SELECT cluster_id, last_seen, resumed_at, coalesce(resumed_at, TIMESTAMP '2025-06-05 12:00:00') AS ended_at
FROM silences
WHERE rule = 'master_silent' AND last_seen IS NOT NULL
