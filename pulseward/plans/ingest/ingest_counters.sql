-- uses: valid_messages, clusters, port_states
WITH attempts AS (
    SELECT * FROM valid_messages JOIN clusters USING (cluster_id) JOIN write_targets USING (profile_name)
),
failures AS (
    SELECT a.cluster_id, count(*) FILTER (NOT up) AS n_failed
    FROM attempts AS a
    ASOF LEFT JOIN port_states AS p
        ON a.cluster_id = p.cluster_id AND target_name = service_name AND received_at >= since
    GROUP BY ALL
)
SELECT cluster_id, count(seq) - count(reject_reason) AS received, received AS processed,
       count(reject_reason) AS invalid, coalesce(max(n_failed), 0) AS failed_writes,
       invalid + failed_writes AS failed
FROM clusters LEFT JOIN decoded_messages USING (cluster_id) LEFT JOIN failures USING (cluster_id)
GROUP BY cluster_id
