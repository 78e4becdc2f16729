-- uses: decoded_messages
SELECT cluster_id, reject_reason, count(*) AS n, min(seq) AS first_seq,
       min(received_at) AS first_at, max(received_at) AS last_at, n / max(n_messages) AS share
FROM decoded_messages JOIN (SELECT cluster_id, count(*) AS n_messages FROM messages GROUP BY ALL) USING (cluster_id)
WHERE reject_reason IS NOT NULL
GROUP BY cluster_id, reject_reason
