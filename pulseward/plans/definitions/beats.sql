-- The well-formed heartbeats of the three consumers, a repeated seq once.
WITH objects AS MATERIALIZED (
    SELECT DISTINCT seq, cluster_id, received_at AT TIME ZONE 'UTC' AS ts, try(decode(payload)) AS body
    FROM heartbeat_messages
    WHERE try(json_type(body)) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
)
SELECT seq, cluster_id,
       last(m.value ->> '$' ORDER BY m.id) FILTER (m.key = 'consumer_id') AS consumer_id,
       ts,
       last(m.value ->> '$' ORDER BY m.id) FILTER (m.key = 'timestamp') AS time_text
FROM objects, json_each(body) AS m
GROUP BY seq, cluster_id, ts
HAVING consumer_id IN ('master', 'standby1', 'standby2')
