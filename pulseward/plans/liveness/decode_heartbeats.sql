-- uses: beats
SELECT seq, cluster_id, consumer_id, ts,
       CASE
           WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
               '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
           THEN try_cast(regexp_extract(time_text, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
               - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]..:..$'), '+') AS INTERVAL), INTERVAL 0 DAY)
       END AS sent_at,
       epoch_us(ts) - epoch_us(sent_at) AS skew_us
FROM beats
