SELECT (ts AT TIME ZONE 'UTC')::DATE AS reading_date, bed_number,
       count(*) AS n, count(heart_rate) AS n_rates, sum(heart_rate)::BIGINT AS rate_sum,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM readings
WHERE ts IS NOT NULL AND bed_number IS NOT NULL
GROUP BY ALL
