-- The messages that hold a reading.
-- uses: decoded_messages
SELECT * EXCLUDE (reject_reason) FROM decoded_messages WHERE reject_reason IS NULL
