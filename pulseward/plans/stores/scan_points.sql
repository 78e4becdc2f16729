SELECT point_id, replica_name, tags['bed_number'] AS bed_number, ts AT TIME ZONE 'UTC' AS ts,
       field_value AS heart_rate
FROM store_points
WHERE measurement = 'heart_rate' AND field_name = 'heart_rate'
