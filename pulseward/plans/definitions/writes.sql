-- The lines of audit logs that start with an ISO time, and the gap since the write before.
-- uses: run_files
WITH timed AS (
    SELECT file_path, line_no, db, rate, trim(split_part(line_text, ',', 1), E' \t\r\n') AS time_text,
           CASE
               WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
               THEN try_cast(regexp_extract(time_text, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
                   - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]..:..$'), '+') AS INTERVAL), INTERVAL 0 DAY)
           END AS written_at
    FROM run_log_lines JOIN run_files USING (file_path)
    WHERE family = 'writes' AND contains(line_text, ',')
)
SELECT *,
       epoch_us(written_at) - lag(epoch_us(written_at)) OVER (PARTITION BY file_path ORDER BY written_at, line_no)
           AS gap_us
FROM timed
WHERE written_at IS NOT NULL
