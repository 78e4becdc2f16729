SELECT file_path, line_no, regexp_extract(line_text, '"Bed ([0-9]+)"', 1) AS bed_number,
       try_cast(regexp_extract(line_text, '"HR";"([0-9]+)"', 1) AS INT) AS heart_rate
FROM device_lines
WHERE starts_with(file_path, 'exports/') AND bed_number <> '' AND heart_rate IS NOT NULL
