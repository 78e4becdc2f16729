-- Each valid message once for every live target, and whether the latest port probe lets that write fail.
-- uses: valid_messages, port_states
WITH attempts AS (
    SELECT * FROM (SELECT *, 'live' AS profile_name FROM valid_messages) JOIN write_targets USING (profile_name)
)
SELECT a.*, up IS FALSE AS failed
FROM attempts AS a
ASOF LEFT JOIN port_states AS p ON a.cluster_id = p.cluster_id AND target_name = service_name AND received_at >= since
