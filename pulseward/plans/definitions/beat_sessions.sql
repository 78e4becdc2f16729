-- Each consumer's runs of beats that lie at most 10 seconds apart.
-- uses: beats
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY cluster_id, consumer_id ORDER BY ts) + INTERVAL 10 SECOND AS opens
    FROM beats
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cluster_id, consumer_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT cluster_id, consumer_id, min(ts) AS first_beat, max(ts) AS last_beat, count(*) AS n_beats
FROM numbered
GROUP BY cluster_id, consumer_id, session_no
