-- uses: beat_sessions, messages
WITH periods AS (
    SELECT cluster_id, a.consumer_id AS consumer_a, b.consumer_id AS consumer_b,
           greatest(a.first_beat, b.first_beat) AS from_ts, least(a.last_beat, b.last_beat) AS to_ts
    FROM beat_sessions AS a JOIN beat_sessions AS b USING (cluster_id)
    WHERE consumer_a < consumer_b AND from_ts < to_ts
)
SELECT p.*, count(seq) AS n_messages
FROM periods AS p
LEFT JOIN messages AS m ON m.cluster_id = p.cluster_id AND received_at >= from_ts AND received_at < to_ts
GROUP BY ALL
