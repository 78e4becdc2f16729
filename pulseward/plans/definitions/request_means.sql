-- Length and mean of the series of every selected bed, as of its request.
-- uses: selections, points
WITH asked AS (SELECT * FROM selections JOIN requests USING (request_id)),
totals AS (
    SELECT request_id, bed_number, sum(weight) AS n, sum(weight * heart_rate) / sum(weight) AS avg_hr
    FROM (
        SELECT request_id, bed_number, heart_rate, if(ts >= requested_at - INTERVAL 1 MINUTE, 2, 1)::BIGINT AS weight
        FROM asked JOIN points USING (bed_number)
        WHERE ts >= requested_at - to_hours(range_hours) AND ts < requested_at
    )
    GROUP BY ALL
)
SELECT request_id, bed_number, bed_position, range_hours,
       coalesce(n, 0)::BIGINT AS n, coalesce(avg_hr, 0) AS avg_hr
FROM asked LEFT JOIN totals USING (request_id, bed_number)
