-- uses: valid_messages
SELECT * FROM (
    SELECT unnest(['message', 'target']) AS log_form, seq,
           concat_ws(', ', replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''),
                     bed_number, heart_rate) AS line_text,
           unnest([1, (SELECT count(*) FROM write_targets WHERE profile_name = 'live')]) AS copies
    FROM valid_messages
)
WHERE copies > 0
