-- The silences of the master, and of master and first standby together, that outlast their limits.
-- uses: beats, clusters
WITH rules (rule, consumers, after_beat) AS (
    VALUES ('master_silent', ['master'], 15), ('all_silent', ['master', 'standby1'], 10)
),
starts AS (
    SELECT rule, cluster_id, ts AS last_seen, ts + to_seconds(after_beat) AS detected_at
    FROM beats JOIN clusters USING (cluster_id) JOIN rules ON list_contains(consumers, consumer_id)
    WHERE ts BETWEEN started_at AND TIMESTAMP '2025-06-05 12:00:00'
    UNION
    SELECT unnest(['master_silent', 'all_silent']), cluster_id, NULL, started_at + to_seconds(unnest([10, 8]))
    FROM clusters
)
SELECT *, lead(last_seen) OVER (PARTITION BY rule, cluster_id ORDER BY last_seen NULLS FIRST) AS resumed_at
FROM starts
QUALIFY coalesce(resumed_at, TIMESTAMP '2025-06-05 12:00:00') > detected_at
