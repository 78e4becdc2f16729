WITH sheet_lines AS (
    SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS line
    FROM device_lines
    WHERE starts_with(file_path, 'sheets/')
),
fields AS (
    SELECT file_path, line_no,
           unnest(regexp_extract(line, '^(?:"((?:[^"]|"")*)"|([^",]*)),(?:"([^"]*)"|([^",]*))$',
                                 ['quoted_bed', 'bare_bed', 'quoted_rate', 'bare_rate']))
    FROM sheet_lines
    WHERE line_no > 1
      AND file_path IN (SELECT file_path FROM sheet_lines WHERE line_no = 1 AND line = 'Bed Number,Heart Rate')
),
records AS (
    SELECT file_path, line_no, concat(replace(quoted_bed, '""', '"'), bare_bed) AS bed_number,
           try_cast(regexp_extract(concat(quoted_rate, bare_rate), '^[ \t\r\n]*(-?[0-9]+)[ \t\r\n]*$', 1) AS INT)
               AS heart_rate
    FROM fields
    WHERE bed_number <> '' AND heart_rate IS NOT NULL
)
SELECT file_path, line_no, bed_number AS msg_key, bed_number,
       strftime(TIMESTAMP '2025-06-05 12:00:00'
                + to_seconds(3 * (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1)),
                '%Y-%m-%dT%H:%M:%S.%g+00:00') AS time_text,
       heart_rate
FROM records
