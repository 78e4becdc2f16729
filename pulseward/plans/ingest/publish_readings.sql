-- uses: complete_readings
SELECT seq, bed_number AS msg_key,
       json_object('bed_number', bed_number, 'timestamp', time_text, 'heart_rate', heart_rate)::VARCHAR AS payload,
       time_text, heart_rate
FROM (SELECT *, strftime(ts, '%Y-%m-%dT%H:%M:%S.%g+00:00') AS time_text FROM complete_readings)
