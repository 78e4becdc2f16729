-- uses: points
SELECT bed_number, ts AS last_seen, heart_rate AS last_hr,
       lead(ts) OVER (PARTITION BY bed_number ORDER BY ts) AS resumed_at,
       (epoch_us(coalesce(resumed_at, TIMESTAMP '2025-06-05 12:00:00')) - epoch_us(ts)) / 1e6 AS gap_s
FROM points
WHERE ts < TIMESTAMP '2025-06-05 12:00:00'
QUALIFY gap_s > 3600
