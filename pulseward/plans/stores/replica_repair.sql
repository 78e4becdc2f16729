-- uses: replica_points
WITH agreed AS (
    SELECT bed_number, ts,
           arg_min(heart_rate, list_position(['master', 'standby1', 'standby2'], replica_name)) AS agreed_hr
    FROM replica_points
    WHERE replica_name IN ('master', 'standby1', 'standby2')
    GROUP BY ALL
)
SELECT replica_name, bed_number,
       count(*) FILTER (heart_rate IS NULL) AS inserted, count(*) FILTER (heart_rate <> agreed_hr) AS updated,
       count(*) FILTER (heart_rate = agreed_hr) AS unchanged, sum(agreed_hr) AS rate_sum
FROM (SELECT *, unnest(['master', 'standby1', 'standby2']) AS replica_name FROM agreed)
LEFT JOIN replica_points USING (replica_name, bed_number, ts)
GROUP BY ALL
