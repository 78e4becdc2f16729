-- uses: replica_points
SELECT bed_number, ts,
       max(heart_rate) FILTER (replica_name = 'master') AS master_hr,
       max(heart_rate) FILTER (replica_name = 'standby1') AS standby1_hr,
       max(heart_rate) FILTER (replica_name = 'standby2') AS standby2_hr,
       if(count(DISTINCT heart_rate) > 1, 'conflict', 'missing') AS problem
FROM replica_points
WHERE replica_name IN ('master', 'standby1', 'standby2')
GROUP BY bed_number, ts
HAVING count(*) < 3 OR problem = 'conflict'
