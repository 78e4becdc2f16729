-- uses: run_files
WITH pairs AS (
    SELECT file_path, line_no, split_part(line_text, ':', 1) AS key,
           trim(substr(line_text, length(key) + 2), E' \t\r\n') AS value,
           regexp_extract(trim(replace(value, '%', ''), E' \t\r\n'), '^-?[0-9]+(\.[0-9]+)?$') AS share,
           regexp_extract(trim(replace(value, 'GB', ''), E' \t\r\n'), '^-?[0-9]+(\.[0-9]+)?$') AS size
    FROM run_log_lines
    WHERE contains(line_text, ':')
)
SELECT file_path, db, rate,
       nullif(arg_max(value, line_no) FILTER (key LIKE 'Timestamp%'), '') AS time_text,
       nullif(arg_max(value, line_no) FILTER (key LIKE 'Platform%'), '') AS platform,
       try_cast(regexp_extract(arg_max(value, line_no) FILTER (key LIKE 'CPU Cores%'), '^-?[0-9]+$') AS INT)
           AS cpu_cores,
       try_cast(arg_max(share, line_no) FILTER (key LIKE 'CPU Usage%') AS DOUBLE) AS cpu_usage_pct,
       try_cast(arg_max(size, line_no) FILTER (key = 'Memory') AS DOUBLE) AS memory_gb,
       try_cast(arg_max(size, line_no) FILTER (key LIKE 'Memory Used%') AS DOUBLE) AS memory_used_gb,
       try_cast(arg_max(share, line_no) FILTER (key LIKE 'Memory Usage%') AS DOUBLE) AS memory_usage_pct,
       try_cast(regexp_extract(arg_max(share, line_no) FILTER (key LIKE 'Battery%'), '^-?[0-9]+$') AS INT)
           AS battery_pct,
       CASE arg_max(value, line_no) FILTER (key LIKE 'Plugged in%') WHEN 'True' THEN true WHEN 'False' THEN false END
           AS plugged_in
FROM run_files LEFT JOIN pairs USING (file_path)
WHERE family = 'system_info'
GROUP BY file_path, db, rate
