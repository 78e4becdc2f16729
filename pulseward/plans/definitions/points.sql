-- One rate per bed and time; the highest seq wins.
-- uses: complete_readings
SELECT * FROM complete_readings
QUALIFY row_number() OVER (PARTITION BY bed_number, ts ORDER BY seq DESC) = 1
