-- uses: valid_messages
SELECT target_name, seq, bed_number, ts, heart_rate
FROM (SELECT *, 'live' AS profile_name FROM valid_messages) JOIN write_targets USING (profile_name)
