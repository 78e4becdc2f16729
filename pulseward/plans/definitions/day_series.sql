-- The dashboard's 24-hour series, in which the last minute appears twice.
-- uses: day_points
SELECT *, 'historical' AS origin FROM day_points
UNION ALL
SELECT *, 'real_time' FROM day_points WHERE ts >= TIMESTAMP '2025-06-05 11:59:00'
