-- uses: run_files
SELECT file_path, split_part(file_path, '/', 1) AS suite, count(*) AS n_lines, family IS NOT NULL AS fits,
       family, db, rate, run_ts
FROM run_log_lines LEFT JOIN run_files USING (file_path)
GROUP BY ALL
