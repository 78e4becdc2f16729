-- uses: episode_points
SELECT bed_number, start_ts, max(ts) AS end_ts, count(*) AS n, max(heart_rate) AS peak_hr,
       avg(heart_rate) AS avg_hr, if(avg_hr > 120, 'critical', 'elevated') AS level
FROM episode_points
GROUP BY bed_number, start_ts
