"""Writers for CSV reports, text lines, SQL tables, HTTP endpoints and ingest target stores."""
