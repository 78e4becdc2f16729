-- Every bed number of every zone.
SELECT zone_name, lo, unnest(generate_series(lo, hi)) AS bed FROM zones
