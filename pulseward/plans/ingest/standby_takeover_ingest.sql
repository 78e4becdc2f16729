-- uses: valid_messages, lock_states
SELECT seq, m.cluster_id, holder AS consumer_id, bed_number, ts, heart_rate
FROM valid_messages AS m ASOF LEFT JOIN lock_states AS l ON m.cluster_id = l.cluster_id AND received_at >= since
WHERE holder IN ('standby1', 'standby2')
