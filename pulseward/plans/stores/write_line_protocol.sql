-- uses: complete_readings
SELECT seq,
       'heart_rate' || if(tag = '', '', ',bed_number=' || tag)
       || ' heart_rate=' || heart_rate || 'i ' || epoch_us(ts)::HUGEINT * 1000 AS line_text
FROM (SELECT *, replace(regexp_replace(bed_number, '[, =]', '\\\0', 'g'), E'\n', '\n') AS tag FROM complete_readings)
