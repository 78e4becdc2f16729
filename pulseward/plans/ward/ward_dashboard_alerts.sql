-- uses: request_means
SELECT request_id, bed_number, range_hours, n, avg_hr,
       CASE WHEN avg_hr > 120 THEN 'critical' WHEN avg_hr > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM request_means
