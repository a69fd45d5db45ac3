"""Table scans, landed-file parsing and result-table writers."""
