"""Reading and writing logs and tables: batch scans, streams, ingest."""
