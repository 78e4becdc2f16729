-- The lock events with trimmed holders.
SELECT lock_seq, cluster_id, ts AT TIME ZONE 'UTC' AS ts, trim(holder, E' \t\r\n') AS holder FROM lock_events
