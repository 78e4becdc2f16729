-- uses: writes
SELECT file_path, line_no, written_at, gap_us / 1e3 AS gap_ms FROM writes
