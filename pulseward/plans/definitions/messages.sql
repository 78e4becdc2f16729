-- The readings topic, a repeated seq once.
SELECT DISTINCT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM reading_messages
