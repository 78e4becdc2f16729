-- uses: message_points, zone_owners
WITH weighted AS (
    SELECT *, CASE WHEN ts >= TIMESTAMP '2025-06-05 12:00:00' THEN 0
                   WHEN ts >= TIMESTAMP '2025-06-05 11:59:00' THEN 2
                   WHEN ts >= TIMESTAMP '2025-06-05 11:00:00' THEN 1
                   ELSE 0 END::BIGINT AS weight
    FROM message_points
)
SELECT bed_number, coalesce(zone_name, 'Other') AS zone_name,
       sum(weight)::BIGINT AS n, sum(weight * heart_rate) / greatest(n, 1) AS avg_hr,
       CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM weighted
LEFT JOIN zone_owners ON bed = try_cast(regexp_extract(bed_number, '^[ \t\r\n]*([0-9]+)', 1) AS BIGINT)
GROUP BY 1, 2
