-- uses: valid_messages, clusters
SELECT seq, target_name, cluster_id, target_kind, write_order, bed_number, ts, heart_rate
FROM valid_messages JOIN clusters AS c USING (cluster_id) JOIN write_targets USING (profile_name)
WHERE active_db IN (SELECT t.target_kind FROM write_targets AS t WHERE t.profile_name = c.profile_name)
