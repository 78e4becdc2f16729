-- The log files whose name holds a run's identity.
WITH families (family, prefix, ending) AS (
    VALUES ('global', 'global_resource_log', '.csv'),
           ('per_message', 'per_message_resource_log', '.csv'),
           ('writes', 'write_times', '.log'),
           ('system_info', 'system_conditions', '.txt'),
           ('stats', 'container_stats', '.log')
),
named AS (
    SELECT file_path,
           unnest(regexp_extract(
               file_path,
               '(?:^|/)([a-z_]+)_([0-9]{1,6})mpm_([a-z]+)(?:_([0-9]{8}T[0-9]{6}))?(\.[a-z]+)$',
               ['prefix', 'rate', 'db', 'stamp', 'ending']))
    FROM (SELECT DISTINCT file_path FROM run_log_lines)
)
SELECT file_path, family, db, try_cast(rate AS INT) AS rate, try_strptime(stamp, '%Y%m%dT%H%M%S') AS run_ts
FROM named JOIN families USING (prefix, ending)
WHERE stamp = '' OR run_ts IS NOT NULL
