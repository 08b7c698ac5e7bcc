"""Jobs that update the recall table and persist their sync state."""
