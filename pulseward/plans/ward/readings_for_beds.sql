-- uses: selections
SELECT seq, bed_number, ts AT TIME ZONE 'UTC' AS ts, heart_rate
FROM readings
WHERE bed_number IN (SELECT bed_number FROM selections)
