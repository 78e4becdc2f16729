-- uses: points
WITH fates AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS reading_date, heart_rate,
           CASE WHEN ts < TIMESTAMPTZ '2025-05-06 12:00:00+00' THEN 'archived'
                WHEN bed_number IS NULL OR heart_rate IS NULL THEN 'incomplete'
                WHEN seq IN (SELECT seq FROM points) THEN 'stays'
                ELSE 'superseded' END AS fate
    FROM readings
    WHERE ts IS NOT NULL
)
SELECT reading_date, count(*) AS rows_before,
       count(*) FILTER (fate = 'archived') AS archived, count(*) FILTER (fate = 'incomplete') AS incomplete,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'stays') AS rows_after,
       coalesce(sum(heart_rate) FILTER (fate = 'stays'), 0)::BIGINT AS rate_sum
FROM fates
GROUP BY reading_date
