-- uses: complete_readings, bed_zones
SELECT zone_name, date_trunc('minute', ts) AS minute_start,
       count(*) AS n, avg(heart_rate) AS avg_hr, max(heart_rate) AS max_hr,
       count(*) FILTER (heart_rate > 120) AS n_critical,
       count(*) FILTER (heart_rate BETWEEN 101 AND 120) AS n_elevated
FROM complete_readings JOIN bed_zones USING (bed_number)
GROUP BY ALL
