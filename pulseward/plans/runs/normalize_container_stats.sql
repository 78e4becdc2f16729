-- Memory is worked out in whole numbers, so that halves are recognised exactly.
-- uses: run_files
WITH split AS (
    SELECT file_path, line_no, run_ts + to_seconds(5 * (line_no - 1)) AS ts,
           unnest(regexp_extract(
               line_text, '^([^,]*),[ \t\r\n]*(-?)([0-9]+)(?:\.([0-9]+))? *([KMG])iB[ \t\r\n]*(?:/[^,]*)?$',
               ['cpu', 'minus', 'digits', 'decimals', 'unit']))
    FROM run_log_lines JOIN run_files USING (file_path)
    WHERE family = 'stats'
),
fractions AS (
    SELECT *,
           100 * try_cast(concat(digits, decimals) AS HUGEINT)
               * CASE unit WHEN 'K' THEN 1 WHEN 'M' THEN 1024 WHEN 'G' THEN 1024 * 1024 END AS numerator,
           1024 * concat('1', repeat('0', length(decimals)))::HUGEINT AS denominator,
           numerator // denominator AS below,
           below + (2 * (numerator % denominator) + below % 2 > denominator)::INT AS hundredths
    FROM split
)
SELECT file_path, line_no, ts,
       try_cast(regexp_extract(trim(replace(cpu, '%', ''), E' \t\r\n'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS cpu_pct,
       if(minus = '-', -hundredths, hundredths) / 100 AS mem_mb, hundredths IS NULL AS is_error
FROM fractions
