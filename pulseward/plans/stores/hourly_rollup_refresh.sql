-- uses: points, message_points
WITH merged AS (
    SELECT bed_number, ts, coalesce(m.heart_rate, p.heart_rate) AS rate, m.heart_rate IS NOT NULL AS from_message
    FROM points AS p FULL JOIN message_points AS m USING (bed_number, ts)
)
SELECT bed_number, date_trunc('hour', ts) AS hour_start, count(*) AS n, sum(rate)::BIGINT AS rate_sum,
       min(rate) AS min_hr, max(rate) AS max_hr, bool_or(from_message) AS refreshed
FROM merged
GROUP BY ALL
