-- uses: complete_readings
WITH minute_levels AS (
    SELECT bed_number, date_trunc('minute', ts) AS minute_start, avg(heart_rate) AS avg_hr,
           CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
    FROM complete_readings
    GROUP BY 1, 2
)
SELECT bed_number, minute_start, avg_hr,
       lag(level, 1, 'normal') OVER (PARTITION BY bed_number ORDER BY minute_start) AS previous_level, level
FROM minute_levels
QUALIFY level <> previous_level
