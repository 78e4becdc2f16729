-- uses: interruptions, valid_messages, lock_states
WITH held AS (
    SELECT m.*, coalesce(holder IN ('standby1', 'standby2'), false) AS is_covered
    FROM valid_messages AS m ASOF LEFT JOIN lock_states AS l ON m.cluster_id = l.cluster_id AND received_at >= since
)
SELECT o.cluster_id, last_seen, resumed_at, count(seq) AS n_messages,
       count(*) FILTER (is_covered) AS covered, count(*) FILTER (NOT is_covered) AS missed,
       count(DISTINCT bed_number) FILTER (NOT is_covered) AS beds_missed
FROM interruptions AS o
LEFT JOIN held AS h ON h.cluster_id = o.cluster_id AND received_at > last_seen AND received_at < ended_at
GROUP BY ALL
