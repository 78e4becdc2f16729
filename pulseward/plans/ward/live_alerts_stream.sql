-- uses: complete_readings
WITH ticked AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS tick_ts FROM complete_readings
),
means AS (
    SELECT DISTINCT bed_number, tick_ts, count(*) OVER last_day + count(*) OVER last_minute AS n,
           (sum(heart_rate) OVER last_day + sum(heart_rate) OVER last_minute) / n AS avg_hr
    FROM ticked
    WINDOW last_day AS (PARTITION BY bed_number ORDER BY tick_ts RANGE INTERVAL 86395 SECOND PRECEDING),
           last_minute AS (PARTITION BY bed_number ORDER BY tick_ts RANGE INTERVAL 55 SECOND PRECEDING)
)
SELECT *, CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM means
