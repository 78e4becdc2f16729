-- uses: valid_messages
SELECT DISTINCT bed_number, ts, heart_rate FROM valid_messages
