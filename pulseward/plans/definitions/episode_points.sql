-- The points above the elevated limit, each with the start of its episode.
-- uses: points
WITH marked AS (
    SELECT *, lag(heart_rate) OVER in_bed > 100 AND ts <= lag(ts) OVER in_bed + INTERVAL 1 HOUR AS continues
    FROM points
    WINDOW in_bed AS (PARTITION BY bed_number ORDER BY ts)
)
SELECT *, max(ts) FILTER (continues IS NOT TRUE) OVER (PARTITION BY bed_number ORDER BY ts) AS start_ts
FROM marked
WHERE heart_rate > 100
