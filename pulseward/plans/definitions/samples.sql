-- The lines of resource logs that are an ISO time and two numbers.
-- uses: run_files
WITH split AS (
    SELECT *, [trim(field, E' \t\r\n') FOR field IN string_split(line_text, ',')] AS fields, fields[1] AS time_text
    FROM run_log_lines JOIN run_files USING (file_path)
    WHERE family IN ('global', 'per_message')
),
typed AS (
    SELECT file_path, line_no, family, db, rate,
           CASE
               WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
               THEN try_cast(regexp_extract(time_text, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
                   - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]..:..$'), '+') AS INTERVAL), INTERVAL 0 DAY)
           END AS ts,
           try_cast(fields[2] AS DOUBLE) AS cpu_pct, try_cast(fields[3] AS DOUBLE) AS mem_mb
    FROM split
    WHERE len(fields) = 3
      AND regexp_full_match(fields[2], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?')
)
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_first FROM typed WHERE ts IS NOT NULL
