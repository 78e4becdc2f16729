-- uses: silences, lock_states
WITH known AS (SELECT * FROM lock_states WHERE since <= TIMESTAMP '2025-06-05 12:00:00'),
outages AS (SELECT *, detected_at + INTERVAL 8 SECOND AS escalate_at FROM silences WHERE rule = 'all_silent')
SELECT o.cluster_id, last_seen, detected_at, escalate_at, resumed_at,
       early.holder IS NOT NULL OR late.holder IS NOT NULL AS blocked
FROM outages AS o
ASOF LEFT JOIN known AS early ON o.cluster_id = early.cluster_id AND detected_at >= early.since
ASOF LEFT JOIN known AS late ON o.cluster_id = late.cluster_id AND escalate_at >= late.since
