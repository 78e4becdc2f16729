-- uses: requests, day_points
SELECT bed_number, range_hours, ts, heart_rate
FROM (SELECT DISTINCT typed_bed AS bed_number, range_hours FROM requests WHERE typed_bed <> '')
JOIN day_points USING (bed_number)
WHERE ts >= TIMESTAMP '2025-06-05 12:00:00' - to_hours(range_hours)
