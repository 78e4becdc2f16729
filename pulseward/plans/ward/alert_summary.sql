-- uses: request_means
SELECT request_id, count(*) AS n_beds,
       coalesce(string_agg(bed_number, ', ' ORDER BY bed_position) FILTER (avg_hr > 120), '') AS critical_beds,
       coalesce(string_agg(bed_number, ', ' ORDER BY bed_position) FILTER (avg_hr > 100 AND avg_hr <= 120), '')
           AS elevated_beds,
       max(avg_hr) <= 100 AS all_normal
FROM request_means
GROUP BY request_id
