"""Data sources and sinks: landed pages, the remote feed, Parquet tables and shared storage."""
