-- uses: day_series
WITH items AS (
    SELECT *, '{"timestamp":"' || replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
              || '","value":' || heart_rate || '}' AS item
    FROM day_series
    WHERE ts >= TIMESTAMP '2025-06-05 11:00:00'
)
SELECT bed_number,
       concat('[', string_agg(item, ',' ORDER BY ts) FILTER (origin = 'real_time'), ']') AS real_time,
       concat('[', string_agg(item, ',' ORDER BY ts) FILTER (origin = 'historical'), ']') AS historical,
       count(*) FILTER (origin = 'real_time') AS n_real_time,
       count(*) FILTER (origin = 'historical') AS n_historical
FROM (SELECT DISTINCT bed_number FROM points WHERE bed_number <> '') LEFT JOIN items USING (bed_number)
GROUP BY bed_number
