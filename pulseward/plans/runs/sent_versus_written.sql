-- uses: samples, writes
WITH senders AS (
    SELECT f.*, count(ts) AS sent, min(ts) AS first_sent
    FROM run_files AS f LEFT JOIN samples USING (file_path) WHERE f.family = 'per_message' GROUP BY ALL
),
consumers AS (
    SELECT f.*, count(written_at) AS written, min(written_at) AS first_written
    FROM run_files AS f LEFT JOIN writes USING (file_path) WHERE f.family = 'writes' GROUP BY ALL
)
SELECT s.file_path, s.db, s.rate, sent, c.file_path AS write_path, written, sent - written AS missing,
       (epoch_us(first_written) - epoch_us(first_sent)) / 1e6 AS start_delay_s
FROM senders AS s
LEFT JOIN consumers AS c
    ON split_part(c.file_path, '/', 1) = split_part(s.file_path, '/', 1) AND c.db = s.db AND c.rate = s.rate
   AND c.run_ts BETWEEN s.run_ts - INTERVAL 300 SECOND AND s.run_ts
QUALIFY row_number() OVER (PARTITION BY s.file_path ORDER BY c.run_ts DESC, c.file_path) = 1
