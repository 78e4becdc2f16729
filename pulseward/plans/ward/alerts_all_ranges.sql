-- uses: points
WITH ranged AS (SELECT *, unnest([1, 2, 6, 12, 24]) AS range_hours FROM points),
weighted AS (
    SELECT *, TIMESTAMP '2025-06-05 12:00:00' AS as_of,
           (ts < as_of AND ts >= as_of - to_hours(range_hours))::INT AS plain,
           plain + (ts < as_of AND ts >= as_of - INTERVAL 1 MINUTE)::INT AS weight
    FROM ranged
)
SELECT bed_number, range_hours,
       sum(weight)::BIGINT AS n, sum(weight * heart_rate::BIGINT) / greatest(n, 1) AS avg_hr,
       CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level,
       sum(plain)::BIGINT AS plain_n, sum(plain * heart_rate) / greatest(plain_n, 1) AS plain_avg,
       CASE WHEN plain_avg > 120 THEN 'critical' WHEN plain_avg > 100 THEN 'elevated' ELSE 'normal' END AS plain_level
FROM weighted
GROUP BY bed_number, range_hours
