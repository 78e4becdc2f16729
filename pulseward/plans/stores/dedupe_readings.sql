-- uses: complete_readings
SELECT bed_number, ts, max(seq) AS seq, arg_max(heart_rate, r.seq) AS heart_rate,
       count(*) AS versions, count(DISTINCT r.heart_rate) > 1 AS conflicting
FROM complete_readings AS r
GROUP BY bed_number, ts
