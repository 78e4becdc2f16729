-- uses: live_writes
SELECT target_name, seq, bed_number, ts, heart_rate, failed AS redelivered FROM live_writes
