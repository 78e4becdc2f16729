-- uses: day_series, zone_owners
WITH beds AS (SELECT bed_number FROM points UNION SELECT bed::VARCHAR FROM zone_members)
SELECT bed_number, coalesce(zone_name, 'Other') AS zone_name,
       count(ts) AS n, coalesce(avg(heart_rate), 0) AS avg_hr,
       CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM beds
LEFT JOIN day_series USING (bed_number)
LEFT JOIN zone_owners ON bed = try_cast(regexp_extract(bed_number, '^[ \t\r\n]*([0-9]+)', 1) AS BIGINT)
GROUP BY 1, 2
