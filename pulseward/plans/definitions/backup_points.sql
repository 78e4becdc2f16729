-- The master's points of the 30 days before the snapshot.
-- uses: replica_points
SELECT bed_number, ts, heart_rate FROM replica_points
WHERE replica_name = 'master' AND ts >= TIMESTAMP '2025-05-06 12:00:00' AND ts < TIMESTAMP '2025-06-05 12:00:00'
