SELECT seq, bed_number, coalesce(first(zone_name ORDER BY lo, zone_name), 'Other') AS zone_name
FROM (SELECT *, try_cast(regexp_extract(bed_number, '^[ \t\r\n]*([0-9]+)', 1) AS BIGINT) AS bed FROM readings)
LEFT JOIN zones ON bed BETWEEN lo AND hi
GROUP BY seq, bed_number
