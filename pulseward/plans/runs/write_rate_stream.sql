-- uses: writes
SELECT file_path, date_trunc('minute', written_at) AS minute_start, db, rate,
       count(*) AS written, rate - written AS gap, written < 0.9 * rate AS is_low
FROM writes
GROUP BY 1, 2, 3, 4
