-- uses: sender_runs
SELECT *, floor(rate::DOUBLE / 60 * 300)::BIGINT AS expected, expected - logged AS gap,
       logged < 0.9 * expected AS is_low
FROM sender_runs
