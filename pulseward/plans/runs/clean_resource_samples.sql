-- uses: samples
SELECT file_path, line_no, family, ts, cpu_pct, mem_mb, is_first FROM samples
