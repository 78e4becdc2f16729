-- uses: valid_messages
SELECT bed_number, ts, heart_rate, seq, cluster_id
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY bed_number ORDER BY ts DESC, seq DESC) = 1
