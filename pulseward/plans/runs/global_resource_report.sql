-- uses: store_runs
SELECT * FROM store_runs
