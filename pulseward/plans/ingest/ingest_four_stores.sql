-- uses: valid_messages
WITH delivered AS (
    SELECT *, if(target_kind = 'victoriametrics', date_trunc('second', ts), ts) AS stored_ts
    FROM (SELECT *, 'test' AS profile_name FROM valid_messages) JOIN write_targets USING (profile_name)
    WHERE target_kind IN ('influxdb', 'victoriametrics', 'timescaledb', 'baseline')
)
SELECT target_name, bed_number, count(*) AS n, sum(heart_rate)::BIGINT AS rate_sum,
       min(stored_ts) AS first_ts, max(stored_ts) AS last_ts
FROM delivered
GROUP BY ALL
