-- uses: backup_points
SELECT replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS time_text, bed_number, heart_rate
FROM backup_points
