-- uses: points, message_points
SELECT bed_number, ts, coalesce(m.heart_rate, p.heart_rate) AS heart_rate,
       CASE WHEN m.heart_rate IS NULL THEN 'untouched'
            WHEN p.heart_rate IS NULL THEN 'inserted'
            WHEN p.heart_rate = m.heart_rate THEN 'same'
            ELSE 'updated' END AS change_kind
FROM points AS p FULL JOIN message_points AS m USING (bed_number, ts)
