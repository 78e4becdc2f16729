-- The zone that each bed number belongs to.
-- uses: zone_members
SELECT bed, first(zone_name ORDER BY lo, zone_name) AS zone_name FROM zone_members GROUP BY bed
