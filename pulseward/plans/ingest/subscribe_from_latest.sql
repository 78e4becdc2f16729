-- uses: messages, clusters
SELECT cluster_id, count(*) FILTER (NOT taken) AS skipped, count(*) FILTER (taken) AS consumed,
       coalesce(sum(octet_length(payload)) FILTER (taken), 0)::BIGINT AS payload_bytes,
       min(seq) FILTER (taken) AS first_seq, max(seq) FILTER (taken) AS last_seq
FROM (SELECT *, received_at >= started_at AS taken FROM clusters LEFT JOIN messages USING (cluster_id))
GROUP BY cluster_id
