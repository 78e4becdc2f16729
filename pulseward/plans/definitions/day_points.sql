-- The points of the 24 hours before the snapshot.
-- uses: points
SELECT * FROM points
WHERE ts >= TIMESTAMP '2025-06-04 12:00:00' AND ts < TIMESTAMP '2025-06-05 12:00:00'
