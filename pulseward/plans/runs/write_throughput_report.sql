-- uses: write_runs
SELECT * FROM write_runs
