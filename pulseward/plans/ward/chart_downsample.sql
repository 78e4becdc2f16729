-- uses: day_points
SELECT bed_number, time_bucket(INTERVAL 5 MINUTE, ts) AS step_start, count(*) AS n,
       arg_min(heart_rate, ts) AS first_hr, arg_max(heart_rate, ts) AS last_hr,
       min(heart_rate) AS min_hr, max(heart_rate) AS max_hr,
       first(ts ORDER BY heart_rate DESC, ts) AS peak_ts, avg(heart_rate) AS avg_hr
FROM day_points
GROUP BY ALL
