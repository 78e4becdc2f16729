-- Each replica's heart-rate points; the highest point_id wins.
SELECT replica_name, coalesce(tags['bed_number'], '') AS bed_number, ts AT TIME ZONE 'UTC' AS ts,
       arg_max(field_value, point_id) AS heart_rate
FROM store_points
WHERE measurement = 'heart_rate' AND field_name = 'heart_rate'
GROUP BY ALL
