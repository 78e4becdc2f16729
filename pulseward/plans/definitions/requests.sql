-- The dashboard requests with their range in hours and their trimmed typed id.
SELECT request_id, requested_at AT TIME ZONE 'UTC' AS requested_at, zone_names, beds,
       trim(manual_bed, E' \t\r\n') AS typed_bed,
       CASE range_label WHEN '2h' THEN 2 WHEN '6h' THEN 6 WHEN '12h' THEN 12 WHEN '24h' THEN 24 ELSE 1 END
           AS range_hours
FROM ward_requests
