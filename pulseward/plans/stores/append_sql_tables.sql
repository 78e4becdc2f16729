SELECT unnest(['sensor_data', 'heart_rate_data']) AS table_name, bed_number, ts AT TIME ZONE 'UTC' AS ts, heart_rate
FROM readings
WHERE bed_number IS NULL OR length(bed_number) <= 10
