"""Sources and sinks: tables, CSV exports, snapshots and export-line ingest."""
