-- uses: day_series, bed_zones
WITH means AS (
    SELECT bed_number, avg(heart_rate) AS avg_hr
    FROM (SELECT DISTINCT bed_number FROM points) LEFT JOIN day_series USING (bed_number)
    GROUP BY ALL
)
SELECT zone_name,
       count(*) FILTER (avg_hr > 120) AS n_critical,
       count(*) FILTER (avg_hr > 100 AND avg_hr <= 120) AS n_elevated,
       count(*) FILTER (avg_hr <= 100) AS n_normal,
       count(*) FILTER (avg_hr IS NULL) AS n_silent,
       first(bed_number ORDER BY avg_hr DESC, bed_number) FILTER (avg_hr IS NOT NULL) AS worst_bed,
       max(avg_hr) AS worst_avg
FROM means JOIN bed_zones USING (bed_number)
GROUP BY ALL
