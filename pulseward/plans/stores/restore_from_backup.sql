-- uses: backup_points
SELECT bed_number, ts, coalesce(b.heart_rate, s.heart_rate) AS heart_rate,
       CASE WHEN s.heart_rate IS NULL THEN 'inserted'
            WHEN s.heart_rate <> b.heart_rate THEN 'replaced'
            ELSE 'kept' END AS change_kind
FROM (SELECT * FROM replica_points WHERE replica_name = 'standby2') AS s
FULL JOIN backup_points AS b USING (bed_number, ts)
