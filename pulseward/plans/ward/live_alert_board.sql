-- uses: complete_readings
WITH weighted AS (
    SELECT *, TIMESTAMP '2025-06-05 12:00:00' AS tick_ts,
           CASE WHEN ts >= tick_ts OR ts < tick_ts - INTERVAL 24 HOUR THEN 0
                WHEN ts >= tick_ts - INTERVAL 1 MINUTE THEN 2 ELSE 1 END::BIGINT AS weight
    FROM complete_readings
)
SELECT bed_number, tick_ts, sum(weight)::BIGINT AS n, if(n = 0, 0, sum(weight * heart_rate) / n) AS avg_hr,
       CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM weighted
GROUP BY bed_number, tick_ts
