-- The readings without nulls, on the UTC clock.
SELECT seq, bed_number, ts AT TIME ZONE 'UTC' AS ts, heart_rate
FROM readings
WHERE bed_number IS NOT NULL AND ts IS NOT NULL AND heart_rate IS NOT NULL
