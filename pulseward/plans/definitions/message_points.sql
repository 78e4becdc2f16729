-- One rate per bed and time among the valid messages; the highest seq wins.
-- uses: valid_messages
SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM valid_messages GROUP BY ALL
