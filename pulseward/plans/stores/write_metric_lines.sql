-- uses: complete_readings
SELECT seq,
       'heart_rate{bed="' || replace(regexp_replace(bed_number, '[\\"]', '\\\0', 'g'), E'\n', '\n') || '"} '
       || heart_rate || ' ' || floor(epoch(ts))::BIGINT AS line_text
FROM complete_readings
