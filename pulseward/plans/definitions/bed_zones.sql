-- The zone of each id in the readings, by its leading digits.
-- uses: zone_owners
SELECT bed_number, coalesce(zone_name, 'Other') AS zone_name
FROM (SELECT DISTINCT bed_number FROM readings)
LEFT JOIN zone_owners ON bed = try_cast(regexp_extract(bed_number, '^[ \t\r\n]*([0-9]+)', 1) AS BIGINT)
