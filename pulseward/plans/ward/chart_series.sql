-- uses: day_series
SELECT bed_number, row_number() OVER (PARTITION BY bed_number ORDER BY ts, origin) AS point_no,
       ts, heart_rate, origin
FROM day_series
