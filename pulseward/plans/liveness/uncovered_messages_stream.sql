-- uses: messages, beats
SELECT m.seq, m.cluster_id, msg_key, received_at
FROM messages AS m ASOF LEFT JOIN beats AS b ON m.cluster_id = b.cluster_id AND received_at >= ts
WHERE ts IS NULL OR ts < received_at - INTERVAL 10 SECOND
