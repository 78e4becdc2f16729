-- uses: points
WITH means AS (
    SELECT bed_number, ts, count(*) OVER last_hour + count(*) OVER last_minute AS n,
           (sum(heart_rate) OVER last_hour + sum(heart_rate) OVER last_minute) / n AS avg_hr
    FROM points
    WINDOW last_hour AS (PARTITION BY bed_number ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING),
           last_minute AS (PARTITION BY bed_number ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
)
SELECT *, CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM means
