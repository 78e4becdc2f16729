-- uses: run_files
WITH snapshot_lines AS (
    SELECT file_path, line_no, trim(line_text, E' \t\r\n') AS line,
           min(line_no) FILTER (line = '') OVER (PARTITION BY file_path) AS blank_line
    FROM run_log_lines JOIN run_files USING (file_path)
    WHERE family = 'system_info'
),
processes AS (
    SELECT file_path, line_no,
           regexp_extract(line, '(?s)^(.+)[ \t](-?[0-9]+(?:\.[0-9]+)?)$', ['name', 'cpu']) AS parts,
           trim(parts['name'], E' \t\r\n') AS command, try_cast(parts['cpu'] AS DOUBLE) AS cpu_pct
    FROM snapshot_lines
    WHERE line_no > blank_line AND cpu_pct IS NOT NULL
)
SELECT file_path,
       row_number() OVER (PARTITION BY file_path ORDER BY cpu_pct DESC, command, line_no)::INT AS cpu_rank,
       command, cpu_pct
FROM processes
QUALIFY cpu_rank <= 15
