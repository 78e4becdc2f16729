-- Each request's distinct beds, in page order.
-- uses: requests, zone_members
WITH ticked AS (
    SELECT request_id, bed::VARCHAR AS bed_number
    FROM (SELECT request_id, unnest(zone_names) AS zone_name FROM requests) JOIN zone_members USING (zone_name)
    UNION
    SELECT request_id, unnest(beds) FROM requests
),
chosen AS (
    SELECT *, false AS typed_only FROM ticked
    UNION ALL
    SELECT *, true FROM (SELECT request_id, typed_bed FROM requests EXCEPT SELECT * FROM ticked)
)
SELECT request_id, bed_number,
       row_number() OVER (PARTITION BY request_id ORDER BY typed_only, length(bed_number), bed_number)::INT
           AS bed_position,
       typed_only
FROM chosen
WHERE bed_number <> ''
