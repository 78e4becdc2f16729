-- uses: episode_points, selections, requests
SELECT p.bed_number, start_ts, max(ts) AS end_ts, max(heart_rate) AS peak_hr, count(DISTINCT request_id) AS n_requests,
       min(requested_at) AS first_seen_at, (epoch_us(first_seen_at) - epoch_us(start_ts)) / 1e6 AS wait_s
FROM episode_points AS p
LEFT JOIN (SELECT * FROM selections JOIN requests USING (request_id)) AS r
    ON p.bed_number = r.bed_number AND ts >= requested_at - to_hours(range_hours) AND ts < requested_at
GROUP BY p.bed_number, start_ts
