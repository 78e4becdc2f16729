-- Each message's values and the first check that it fails.
-- DuckDB's JSON reader allows NaN and trailing commas, so those are ruled out apart from it.
-- uses: messages
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM messages),
objects AS MATERIALIZED (
    SELECT seq, body FROM texts
    WHERE try(json_type(body)) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
),
members AS (
    SELECT seq, m.key, m.type, m.value ->> '$' AS text
    FROM objects, json_each(body) AS m
    QUALIFY row_number() OVER (PARTITION BY seq, m.key ORDER BY m.id DESC) = 1
),
typed AS (
    SELECT seq, count(*) AS n_keys,
           max(CASE WHEN type = 'VARCHAR' THEN text WHEN type LIKE '%BIGINT' THEN try_cast(text AS INT)::VARCHAR END)
               FILTER (key = 'bed_number') AS bed_number,
           max(try_cast(text AS INT)) FILTER (key = 'heart_rate' AND type LIKE '%BIGINT') AS heart_rate,
           max(text) FILTER (key = 'timestamp' AND type = 'VARCHAR') AS time_text
    FROM members
    WHERE key IN ('bed_number', 'heart_rate', 'timestamp')
    GROUP BY seq
)
SELECT seq, cluster_id, received_at, bed_number, heart_rate,
       date_trunc('millisecond', CASE
           WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
               '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
           THEN try_cast(regexp_extract(time_text, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
               - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]..:..$'), '+') AS INTERVAL), INTERVAL 0 DAY)
       END) AS ts,
       CASE WHEN payload IS NOT NULL AND texts.body IS NULL THEN 'bad_encoding'
            WHEN objects.body IS NULL THEN 'bad_json'
            WHEN coalesce(n_keys, 0) < 3 THEN 'missing_key'
            WHEN bed_number IS NULL THEN 'bad_bed'
            WHEN heart_rate IS NULL THEN 'bad_rate'
            WHEN ts IS NULL THEN 'bad_time' END AS reject_reason
FROM texts LEFT JOIN objects USING (seq) LEFT JOIN typed USING (seq)
