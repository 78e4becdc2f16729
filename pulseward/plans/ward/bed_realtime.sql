-- uses: day_series
SELECT bed_number, ts, heart_rate, epoch_us(TIMESTAMP '2025-06-05 12:00:00') - epoch_us(ts) AS age_us
FROM day_series
WHERE origin = 'real_time'
